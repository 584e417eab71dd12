"""User-facing errors and input validation."""


class InputError(ValueError):
    """Raised for a missing input, a missing column or an invalid setting."""


def require_positive(**settings: int) -> None:
    """Raise `InputError` if any setting is less than 1."""
    for name, value in settings.items():
        if value < 1:
            raise InputError(f"{name} must be at least 1, not {value}")
