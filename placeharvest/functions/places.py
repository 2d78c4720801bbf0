"""Column expressions for nested and flattened place records."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from placeharvest.functions.text import normalize_nfkc, null_to_empty, strip
from placeharvest.schemas import PLACE_FIELDS

# The site's placeholder for a missing phone number: "none" followed by a full-width comma.
NO_PHONE = "无，"
TYPE_SEPARATOR = "、"

_ADDRESS_FIELDS = ("city", "district", "street")
_PHONE_SEPARATORS = "[,;/、]"
_PHONE_DIGITS = (7, 15)


def clear_placeholders(value: Column, *placeholders: str) -> Column:
    """Replace ``value`` with an empty string if it matches a placeholder after trimming."""
    return F.when(strip(value).isin(*placeholders), "").otherwise(value)


def build_place_struct() -> Column:
    """Build a struct of the six place columns, nesting city, district and street in ``address``."""
    return F.struct(
        "name", F.struct(*_ADDRESS_FIELDS).alias("address"), "phone_number", "type"
    )


def flatten_place(struct_col: str = "poi") -> list[Column]:
    """Flatten a place struct into its six columns, preserving nulls."""
    return [_get_nested_field(struct_col, field).alias(field) for field in PLACE_FIELDS]


def export_fields(fields: Sequence[str] = PLACE_FIELDS) -> list[Column]:
    """Select ``poi`` fields, replacing nulls and the phone placeholder with empty strings."""
    values = {field: null_to_empty(_get_nested_field("poi", field)) for field in fields}
    if "phone_number" in values:
        values["phone_number"] = clear_placeholders(values["phone_number"], NO_PHONE)
    return [value.alias(field) for field, value in values.items()]


def count_non_empty_fields() -> Column:
    """Count the non-empty values across the six flat place columns."""
    return F.size(F.array_remove(F.array(*PLACE_FIELDS), ""))


def extract_phone_numbers(phone_field: Column | str) -> Column:
    """Extract distinct, digits-only phone numbers of plausible length from free text, in order."""
    parts = F.split(normalize_nfkc(phone_field), _PHONE_SEPARATORS)
    numbers = F.transform(parts, lambda part: F.regexp_replace(part, "[^0-9]", ""))
    return F.array_distinct(
        F.filter(numbers, lambda n: F.length(n).between(*_PHONE_DIGITS))
    )


def split_categories(type_field: Column | str) -> Column:
    """Split a delimited type field into distinct, non-empty business categories."""
    categories = F.transform(F.split(type_field, TYPE_SEPARATOR), strip)
    return F.array_distinct(F.array_remove(categories, ""))


def _get_nested_field(struct_col: str, field: str) -> Column:
    return F.col(
        f"{struct_col}.address.{field}"
        if field in _ADDRESS_FIELDS
        else f"{struct_col}.{field}"
    )
