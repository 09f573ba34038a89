"""Display labels and normalized comparison keys derived from raw CRM text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard placeholder for a school without a valid sales owner.
UNASSIGNED = "(no asignado)"

_ACCENTED = "áàâäãéèêëíìîïóòôöõúùûüñç"
_UNACCENTED = "aaaaaeeeeiiiiooooouuuunc"
# Name annotations: anything in parentheses, and the campus ("sede") after a comma.
_ANNOTATION_PATTERN = r"\([^()]*\)|, *sede\b[^,]*"


def owner_name(login: Column) -> Column:
    """Convert `first.last@host` to `first last`; null and other formats map to `UNASSIGNED`.

    Only the first dot becomes a space, and it must come before the first `@`.
    """
    local_part = F.substring_index(login, "@", 1)
    dot_pos = F.instr(local_part, ".")
    display_name = F.overlay(local_part, F.lit(" "), dot_pos)
    return F.when(login.contains("@") & (dot_pos > 0), display_name).otherwise(
        UNASSIGNED
    )


def sort_keys(text: Column, collation: str | None = None) -> list[Column]:
    """Return keys that sort by the optional `collation` (such as "es"), then by code point."""
    return [F.collate(text, collation), text] if collation else [text]


def text_order(text: Column, collation: str | None = None) -> list[Column]:
    """Return ascending sort expressions for `sort_keys`, with nulls last."""
    return [key.asc_nulls_last() for key in sort_keys(text, collation)]


def folded(text: Column) -> Column:
    """Trim and lowercase text; return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def lower_and_strip_accents(text: Column) -> Column:
    """Lowercase text and strip accents in both composed and decomposed Unicode forms."""
    return F.regexp_replace(
        F.translate(F.lower(text), _ACCENTED, _UNACCENTED), r"\p{M}", ""
    )


def plain_name(name: Column) -> Column:
    """Lowercase a name and strip accents, punctuation and annotations; return null if empty."""
    stripped = F.regexp_replace(lower_and_strip_accents(name), _ANNOTATION_PATTERN, "")
    return F.nullif(
        F.trim(F.regexp_replace(stripped, r"[^\p{L}\p{N}]+", " ")), F.lit("")
    )
