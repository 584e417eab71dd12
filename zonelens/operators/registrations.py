"""Transform registry responses into registration records.

A response is valid if it has status 200 and its body is a single JSON object. Bodies are parsed map-side,
and only the fields a job requests are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    col,
    datediff,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from zonelens.functions import rdap
from zonelens.functions.columns import with_optimizer_barrier
from zonelens.functions.dates import utc_time
from zonelens.functions.documents import is_json_object
from zonelens.functions.text import empty_if_null
from zonelens.lineage import checkpoint
from zonelens.operators.history import build_scd2_history
from zonelens.operators.keyed import earliest_per_key, latest_per_key

FieldExtractor = Callable[[Column], Column]

REQUEST_ORDER = ("requested_at", "request_id")
_BAD_BODY = "not one JSON object"

# Fields tracked in the change history.
TRACKED_FIELDS: dict[str, FieldExtractor] = {
    "status": rdap.status_list,
    "registrar_name": rdap.registrar_name,
    "nameservers": rdap.nameserver_list,
}

# Flattened record columns mapped to their source: an event action, a role and vCard property, or an address field.
DATE_COLUMNS = {
    "registration_date": "registration",
    "last_changed_date": "last changed",
    "last_update_rdap_date": "last update of RDAP database",
}
CONTACT_COLUMNS = {
    "registrant_name": ("registrant", "fn"),
    "registrant_email": ("registrant", "email"),
    "admin_name": ("administrative", "fn"),
    "admin_email": ("administrative", "email"),
    "tech_name": ("technical", "fn"),
    "tech_email": ("technical", "email"),
    "registrar_name": ("registrar", "fn"),
}
ADDRESS_COLUMNS = {
    "registrar_addr": "street",
    "registrar_city": "city",
    "registrar_region": "region",
    "registrar_postalcode": "postal_code",
    "registrar_country": "country",
}

_TEXT_COLUMNS = (
    "domain",
    "ldh_name",
    "status",
    *DATE_COLUMNS,
    *CONTACT_COLUMNS,
    *ADDRESS_COLUMNS,
    "reseller_name",
)
RECORD_SCHEMA = f"{' string, '.join(_TEXT_COLUMNS)} string, nameservers string, delegation_signed boolean"


def parse_valid_responses(responses: DataFrame) -> DataFrame:
    """Parse valid responses into (domain, requested_at, request_id, document)."""
    document = with_optimizer_barrier(rdap.parse_document("body")).alias("document")
    parsed = responses.filter(rdap.is_http_ok()).select(
        "domain", *REQUEST_ORDER, document
    )
    return parsed.filter(col("document").isNotNull())


def filter_valid_responses(responses: DataFrame) -> DataFrame:
    """Return the valid responses, with their bodies validated but not parsed."""
    return _validate_responses(responses).filter("sound").drop("sound")


def bad_bodies(responses: DataFrame) -> DataFrame:
    """Return the HTTP 200 responses whose body is not a single JSON object."""
    malformed = (
        _validate_responses(responses)
        .filter(~col("sound"))
        .select(*REQUEST_ORDER, "domain", "registry", "body")
    )
    return malformed.withColumn("reason", lit(_BAD_BODY))


def sort_answers(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the results of both `parse_valid_responses` and `bad_bodies`, parsing each body only once."""
    document = with_optimizer_barrier(rdap.parse_document("body")).alias("document")
    parsed = responses.filter(rdap.is_http_ok()).select(
        *REQUEST_ORDER, "domain", "registry", "body", document
    )
    parsed = checkpoint(
        parsed.withColumn("body", when(isnull("document"), col("body")))
    )
    malformed = (
        parsed.filter("document is null")
        .drop("document")
        .withColumn("reason", lit(_BAD_BODY))
    )
    return parsed.filter("document is not null").drop("registry", "body"), malformed


def _validate_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(rdap.is_http_ok()).select(
        "*", with_optimizer_barrier(is_json_object("body")).alias("sound")
    )


def extract_fields(responses: DataFrame, **extractors: FieldExtractor) -> DataFrame:
    """Extract the given fields from every valid response, along with `domain`, `requested_at` and `request_id`."""
    document = col("document")
    extracted = {name: extractor(document) for name, extractor in extractors.items()}
    return parse_valid_responses(responses).withColumns(extracted).drop("document")


def get_latest_fields(responses: DataFrame, **extractors: FieldExtractor) -> DataFrame:
    """Return the given fields from each domain's latest valid response."""
    return latest_per_key(
        extract_fields(responses, **extractors), ["domain"], REQUEST_ORDER
    ).drop(*REQUEST_ORDER)


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten every valid response into the registration record columns. Missing strings are '', never null."""
    return _flatten_documents(parse_valid_responses(responses))


def _flatten_documents(documents: DataFrame) -> DataFrame:
    document = col("document")
    vcards = documents.withColumns(
        {role: rdap.extract_vcard(document, role) for role in rdap.ROLES}
    )
    return vcards.withColumn(
        "address", rdap.extract_vcard_address(col("registrar"))
    ).select(
        "domain",
        *REQUEST_ORDER,
        empty_if_null(document.ldhName).alias("ldh_name"),
        rdap.status_list(document).alias("status"),
        *(
            rdap.event_date(document, action).alias(name)
            for name, action in DATE_COLUMNS.items()
        ),
        *(
            rdap.extract_vcard_text(col(role), prop).alias(name)
            for name, (role, prop) in CONTACT_COLUMNS.items()
        ),
        *(
            rdap.address_field("address", field).alias(name)
            for name, field in ADDRESS_COLUMNS.items()
        ),
        rdap.extract_vcard_text(col("reseller"), "fn").alias("reseller_name"),
        rdap.nameserver_list(document).alias("nameservers"),
        rdap.is_signed(document).alias("delegation_signed"),
    )


def first_records(
    responses: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Flatten each domain's earliest valid response, which completed its lookup, optionally selecting `columns`."""
    return flatten_earliest(parse_valid_responses(responses), columns).drop(
        *REQUEST_ORDER
    )


def flatten_earliest(
    documents: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Flatten each domain's earliest document from `parse_valid_responses`, in the same format as `flatten`.

    For full records, the documents are shuffled and only the earliest one's vCards are parsed. If `columns` lists
    the columns to return besides `domain`, they are projected first, so the remaining fields are never shuffled.
    """
    if columns is None:
        return _flatten_documents(
            earliest_per_key(documents, ["domain"], REQUEST_ORDER)
        )
    return earliest_per_key(
        _flatten_documents(documents).select("domain", *REQUEST_ORDER, *columns),
        ["domain"],
        REQUEST_ORDER,
    )


def contacts(responses: DataFrame) -> DataFrame:
    """Return each domain's current contact per role. If entities share a role, the last is used, even if blank."""

    def extract_contacts(document: Column) -> Column:
        roles = transform(document.entities, rdap.role_of)
        return transform(
            array_distinct(array_compact(roles)),
            lambda role: struct(
                role.alias("role"),
                array_size(
                    F.filter(roles, lambda entity_role: entity_role == role)
                ).alias("entity_count"),
                rdap.extract_vcard(document, role).alias("card"),
            ),
        )

    vcards = get_latest_fields(responses, contacts=extract_contacts).select(
        "domain", inline("contacts")
    )
    return vcards.withColumn("address", rdap.extract_vcard_address(col("card"))).select(
        "domain",
        "role",
        "entity_count",
        rdap.extract_vcard_text(col("card"), "fn").alias("name"),
        rdap.extract_vcard_text(col("card"), "email").alias("email"),
        *(
            rdap.address_field("address", field).alias(field)
            for field in ADDRESS_COLUMNS.values()
        ),
    )


def extract_event_dates(responses: DataFrame) -> DataFrame:
    """Return the last event's date per domain and action, as a raw string and a UTC timestamp (null if invalid)."""

    def extract_events(document: Column) -> Column:
        def summarize_action(action: Column) -> Column:
            matching = F.filter(
                document.events, lambda event: event.eventAction == action
            )
            return struct(
                action.alias("action"),
                array_size(matching).alias("occurrences"),
                rdap.event_date(document, action).alias("event_date"),
            )

        return transform(
            array_distinct(array_compact(document.events.eventAction)), summarize_action
        )

    events = get_latest_fields(responses, events=extract_events).select(
        "domain", inline("events")
    )
    return events.withColumn("event_time", utc_time("event_date"))


def find_expiring_domains(responses: DataFrame, days: int) -> DataFrame:
    """Find domains that were expired or within `days` calendar days of expiry as of their latest valid response."""
    expirations = extract_fields(
        responses,
        registrar_name=rdap.registrar_name,
        expiration=lambda document: rdap.event_date(document, "expiration"),
    )
    return (
        latest_per_key(expirations, ["domain"], REQUEST_ORDER)
        .withColumns(
            {"checked_at": col("requested_at"), "expires_at": utc_time("expiration")}
        )
        .select("domain", "registrar_name", "checked_at", "expires_at")
        .withColumn("days_left", datediff("expires_at", "checked_at"))
        .filter(col("days_left") <= days)
    )


def build_change_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per domain, merging consecutive valid responses with the same `TRACKED_FIELDS`."""
    snapshots = extract_fields(responses, **TRACKED_FIELDS).distinct()
    history = build_scd2_history(
        snapshots, "domain", REQUEST_ORDER, list(TRACKED_FIELDS)
    )
    return history.withColumnRenamed("observations", "responses")
