import pytest
import sentencepiece

from zonelens.llm.vocabulary import read_model


@pytest.fixture(scope="session")
def model():
    return read_model()


@pytest.fixture(scope="session")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)
