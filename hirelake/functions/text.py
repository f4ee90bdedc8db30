"""Unicode-aware text normalization for cases that Spark's ``trim`` and ``initcap`` miss."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    sort_array,
    split,
)

from hirelake.functions import ColumnOrName

_WHITESPACE_RUN = r"(?U)\s+"
_NON_WHITESPACE = r"(?U)\S"
_TRIMMED_TEXT = r"(?Us)\S(?:.*\S)?"
_CASED_RUN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]+"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, _TRIMMED_TEXT, 0)


def fold(text: ColumnOrName) -> Column:
    """Strip and lowercase text to normalize names for comparison."""
    return lower(strip(text))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return ~rlike(null_to_empty(text), lit(_NON_WHITESPACE))


def title_case(text: ColumnOrName) -> Column:
    """Collapse whitespace and capitalize every run of cased letters, e.g. ``Ui/Ux 2Nd``.

    ``initcap`` only starts a word after a space, so each run is temporarily prefixed with a tab
    and a space. The tab is a safe marker because no tabs remain after collapsing whitespace.
    """
    collapsed = regexp_replace(text, _WHITESPACE_RUN, " ")
    marked = regexp_replace(collapsed, _CASED_RUN, "\t $0")
    return replace(initcap(marked), lit("\t "), lit(""))


def sort_tokens(text: ColumnOrName) -> Column:
    """Sort lowercased tokens by code point and join them with spaces, treating null as empty."""
    return array_join(
        sort_array(split(fold(null_to_empty(text)), _WHITESPACE_RUN)), " "
    )
