"""Field extraction for RDAP domain objects (RFC 9083) and their embedded vCards (RFC 7095)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    get,
    transform,
    try_parse_json,
    when,
)

from zonelens.functions.columns import ColumnOrName, null_as_false, last_where
from zonelens.functions.documents import is_json_object, parse_json, parse_object
from zonelens.functions.text import empty_if_null

HTTP_OK = 200
HTTP_NOT_FOUND = 404
HTTP_RATE_LIMITED = 429

# Contact roles in precedence order: an entity with multiple roles is assigned only the first match.
ROLES = ("registrant", "administrative", "technical", "registrar", "reseller")

# vCard address fields in positional order.
ADDRESS_FIELDS = (
    "post_box",
    "extended",
    "street",
    "city",
    "region",
    "postal_code",
    "country",
)

# A vCard mixes strings, objects and lists in one array, so it is kept as raw JSON until a field is needed.
DOCUMENT_SCHEMA = """
    ldhName string,
    status array<string>,
    events array<struct<eventAction: string, eventDate: string>>,
    entities array<struct<roles: array<string>, vcardArray: array<string>>>,
    nameservers array<struct<ldhName: string>>,
    secureDNS struct<delegationSigned: boolean>
"""


def is_http_ok() -> Column:
    """Check whether a response has status 200, regardless of its body."""
    return col("http_status").eqNullSafe(HTTP_OK)


def is_rate_limited() -> Column:
    """Check whether a response has status 429."""
    return col("http_status").eqNullSafe(HTTP_RATE_LIMITED)


def is_valid_response() -> Column:
    """Check whether a response has status 200 and a single JSON object as its body."""
    return is_http_ok() & is_json_object("body")


def parse_document(body: ColumnOrName) -> Column:
    """Parse a response body with `DOCUMENT_SCHEMA`, returning null unless it is a single JSON object."""
    return parse_object(body, DOCUMENT_SCHEMA)


def status_list(document: Column) -> Column:
    """Return the status values as a comma-separated string."""
    return empty_if_null(array_join(document.status, ","))


def nameserver_list(document: Column) -> Column:
    """Return the nameservers as a comma-separated string, with an empty entry for each missing name."""
    return empty_if_null(array_join(document.nameservers.ldhName, ",", ""))


def is_signed(document: Column) -> Column:
    """Check whether the delegation is signed with DNSSEC."""
    return null_as_false(document.secureDNS.delegationSigned)


def event_date(document: Column, action: Column | str) -> Column:
    """Return the date string of the last event with the given action, or '' if there is none."""
    return empty_if_null(
        last_where(document.events, lambda event: event.eventAction == action).eventDate
    )


def role_of(entity: Column) -> Column:
    """Return an entity's highest-precedence role in `ROLES`, or null if it has none."""
    return coalesce(*(when(array_contains(entity.roles, role), role) for role in ROLES))


def extract_vcard(document: Column, role: Column | str) -> Column:
    """Extract the vCard properties of the last entity assigned `role`, each as [name, parameters, type, value]."""
    entity = last_where(document.entities, lambda entity: role_of(entity) == role)
    return parse_json(get(entity.vcardArray, 1), "array<array<string>>")


def extract_vcard_text(vcard: Column, property_name: str) -> Column:
    """Extract the last value of a vCard property such as 'fn' or 'email', or '' if it is missing."""
    return empty_if_null(
        get(last_where(vcard, lambda prop: get(prop, 0) == property_name), 3)
    )


def extract_vcard_address(vcard: Column) -> Column:
    """Extract the fields of the last complete vCard address, or null. List-valued fields are joined with commas."""
    addresses = transform(
        F.filter(vcard, lambda prop: get(prop, 0) == "adr"),
        lambda prop: try_parse_json(get(prop, 3)).try_cast("array<variant>"),
    )
    return transform(
        last_where(addresses, lambda fields: array_size(fields) >= len(ADDRESS_FIELDS)),
        lambda field: coalesce(
            array_join(field.try_cast("array<string>"), ",", ""),
            field.try_cast("string"),
        ),
    )


def address_field(address: ColumnOrName, field: str) -> Column:
    """Return one of `ADDRESS_FIELDS` from an `extract_vcard_address` result, or '' if it is missing."""
    return empty_if_null(get(address, ADDRESS_FIELDS.index(field)))


def registrar_name(document: Column) -> Column:
    """Return the registrar name, or '' if it is missing."""
    return extract_vcard_text(extract_vcard(document, "registrar"), "fn")
