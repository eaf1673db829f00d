"""Text expressions used by the reports: policy numbers, streets, names, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlake.functions.coerce import col_


def policy_state(number: Column | str) -> Column:
    """Characters 1-2 of a policy number are the state."""
    return F.substring(col_(number), 1, 2)


def policy_prefix(number: Column | str) -> Column:
    """Characters 1-4 of a policy number are state plus product."""
    return F.substring(col_(number), 1, 4)


def base_number(number: Column | str) -> Column:
    """The number without its renewal-term suffix: text before the first '-'."""
    return F.substring_index(col_(number), "-", 1)


def renewal_term(number: Column | str) -> Column:
    """Whole number after the first '-': 0 without a '-', null when not all digits."""
    n = col_(number)
    rest = F.substr(n, F.instr(n, "-") + 1)
    return (F.when(F.instr(n, "-") == 0, F.lit(0))
            .when(rest.rlike("^[0-9]+$"), rest.try_cast("int")))


def strip_term_suffix(number: Column | str) -> Column:
    """The number without a trailing '-digits' suffix."""
    return F.regexp_replace(col_(number), r"-[0-9]+$", "")


def is_renewal_number(number: Column | str) -> Column:
    """A renewal term's number ends in '-' followed by digits."""
    return col_(number).rlike(r"-[0-9]+$")


def split_street(street: Column | str) -> tuple[Column, Column, Column]:
    """Strict house-number split: returns (trimmed street, number, name).

    All digits: number only.  Leading digit: number is the text before the
    first blank, name the trimmed rest.  Otherwise name only.
    """
    s = F.trim(col_(street))
    empty = s.isNull() | (s == "")
    first_blank = F.instr(s, " ")
    head = F.when(first_blank > 0, F.substring(s, 1, first_blank - 1)).otherwise(s)
    tail = F.when(first_blank > 0, F.trim(F.substr(s, first_blank + 1)))
    number = (F.when(empty, F.lit(None).cast("string"))
              .when(s.rlike("^[0-9]+$"), s)
              .when(s.rlike("^[0-9]"), head))
    name = (F.when(empty, F.lit(None).cast("string"))
            .when(s.rlike("^[0-9]+$"), F.lit(None).cast("string"))
            .when(s.rlike("^[0-9]"), F.when(tail != "", tail))
            .otherwise(s))
    return s, number, name


def proper_case(c: Column | str) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    Unlike ``initcap`` this also breaks words at punctuation:
    ``mary-ann o'neil`` becomes ``Mary-Ann O'Neil``.
    """
    lowered = F.lower(col_(c))
    # Split keeping delimiters: runs of letters and runs of non-letters alternate.
    parts = F.regexp_extract_all(lowered, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.array_join(F.transform(parts, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substr(p, F.lit(2)))), "")


def concat_null_as_empty(*cols: Column | str) -> Column:
    """String concatenation that treats null parts as empty text."""
    return F.concat(*[F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols])


def join_names(*cols: Column | str) -> Column:
    """Join name parts with single spaces, skipping null or blank parts."""
    parts = [F.when(F.trim(col_(c)) != "", F.trim(col_(c))) for c in cols]
    return F.concat_ws(" ", *parts)


def insured_full_name(insured: Column | str) -> Column:
    """First, middle and last name; the display name when first and last are blank."""
    ins = col_(insured)

    def blank(x: Column) -> Column:
        return x.isNull() | (F.trim(x) == "")

    joined = join_names(ins["first_name"], ins["middle_name"], ins["last_name"])
    return F.when(blank(ins["first_name"]) & blank(ins["last_name"]), ins["display_name"]).otherwise(joined)


def money_text(amount: Column | str) -> Column:
    """US currency text: '$1,234.50', negatives '-$12.00'."""
    a = col_(amount)
    body = F.concat(F.lit("$"), F.format_number(F.abs(a).cast("decimal(38,2)"), 2))
    return F.when(a < 0, F.concat(F.lit("-"), body)).otherwise(body)


def coverage_key(code: Column | str) -> Column:
    """One coverage key for policy and claim coverages: UMBI reads as UMB, UMPD as UMP."""
    c = col_(code)
    return F.when(c == "UMBI", F.lit("UMB")).when(c == "UMPD", F.lit("UMP")).otherwise(c)


def policy_type(product: Column | str) -> Column:
    """Product code trimmed and upper-cased."""
    return F.upper(F.trim(col_(product)))


def capitalize(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest of the whole text."""
    c = col_(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substr(c, F.lit(2))))


def mailing_line(street: Column | str, po_box: Column | str) -> Column:
    """The street, followed by ' PO Box <n>' when a box is present."""
    box = col_(po_box)
    return F.when(box.isNotNull() & (box != ""), F.concat(col_(street), F.lit(" PO Box "), box)).otherwise(col_(street))


def agency_label(name: Column | str, code: Column | str) -> Column:
    """'Name (Code)'; null when either part is null."""
    return F.concat(col_(name), F.lit(" ("), col_(code), F.lit(")"))
