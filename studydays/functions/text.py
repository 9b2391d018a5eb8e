"""String expressions for empty values, report names, and CSV parsing and formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a field and its leading comma. Quantifiers are possessive so that long fields cannot overflow the stack.
_CSV_FIELD_PATTERN = r', *+((?:"[^"]*+(?:""[^"]*+)*+"?)?[^,]*+)'

# Matches quoted text, from an opening or escaped quote to the next escaped quote or the end of the field.
_QUOTED_SEGMENT_PATTERN = r'(?:(?<=\n)"|\G(?<=""))([^"\n]*+)"?("|[^\n]*+)'


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def lookup(key: Column | str, mapping: Mapping[str, str | list[str]]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is absent."""
    map_column = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(map_column, key)


def title_case(text: Column) -> Column:
    """Uppercase the first letter in each sequence of letters and lowercase the rest."""
    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def camel_case(text: Column) -> Column:
    """Convert to camel case, e.g. ``mri_behav`` to ``mriBehav``. Text without an underscore is unchanged."""
    pascal_cased = F.replace(title_case(text), F.lit("_"))
    camel_cased = F.concat(
        F.lower(F.substring(pascal_cased, 1, 1)), F.substr(pascal_cased, F.lit(2))
    )
    return F.when(text.contains("_"), camel_cased).otherwise(text)


def make_names_unique(names: Column) -> Column:
    """Add suffixes to duplicate names in an array: a second ``day`` becomes ``day_2``, or ``day_3`` if that is taken."""

    def suffix_duplicate(name: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(names, 1, index), lambda other: other == name)
        )
        candidates = F.transform(names, lambda _, i: F.concat_ws("_", name, i + 2))
        return F.when(prior_count == 0, name).otherwise(
            F.get(F.array_except(candidates, names), prior_count - 1)
        )

    return F.when(F.size(F.array_distinct(names)) == F.size(names), names).otherwise(
        F.transform(names, suffix_duplicate)
    )


def split_csv(line: Column) -> Column:
    """Split a CSV line into fields, removing leading spaces and quoting.

    ``from_csv`` requires a fixed schema, but each file here has its own header. Most lines can be split directly
    on commas. In the others, the delimiting commas are first replaced with newlines.
    """
    newline_delimited = F.regexp_replace(
        F.concat(F.lit(","), line), _CSV_FIELD_PATTERN, "\n$1"
    )
    unquoted = F.substr(
        F.regexp_replace(newline_delimited, _QUOTED_SEGMENT_PATTERN, "$1$2"), F.lit(2)
    )
    is_plain = ~(line.contains('"') | line.contains(", ") | line.startswith(" "))
    return F.when(is_plain, F.split(line, ",")).otherwise(F.split(unquoted, "\n"))


def csv_line(values: Column) -> Column:
    """Join a string array into a CSV line, quoting only the values that need it. Nulls become empty fields."""

    def quote_if_needed(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(_needs_quotes(value), quoted).otherwise(value)

    needs_quoting = _needs_quotes(F.array_join(values, ""))
    return F.array_join(
        F.when(needs_quoting, F.transform(values, quote_if_needed)).otherwise(values),
        ",",
        "",
    )


def _needs_quotes(text: Column) -> Column:
    return (
        text.contains(",")
        | text.contains('"')
        | text.contains("\n")
        | text.contains("\r")
    )
