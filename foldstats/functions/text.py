"""Text expressions shared by the file readers.

All of these are built-in Spark expressions, so they run inside the JVM and
stay in whole-stage code generation where Spark supports it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip()/str.split() treat as white space
# (str.isspace()): ASCII blanks and separators 0x1C-0x1F, NEL, NBSP and the
# Unicode space separators.  The report readers strip with these rules.
PY_SPACE = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NOT_PY_SPACE = PY_SPACE.replace("[", "[^", 1)

# One line break: CRLF, a lone CR or a lone LF.
LINE_BREAK = "\\r\\n|\\r|\\n"

# A number as the parsers accept it: decimal or exponent form with an
# optional sign, or nan / inf / infinity in any case.
NUMBER_PATTERN = (
    "^[+-]?(?:(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    "|(?i:nan|inf|infinity))\\z"
)
# An integer count: optional sign, decimal digits only.
INTEGER_PATTERN = "^[+-]?[0-9]+\\z"


def split_lines(content: Column) -> Column:
    """Split text into physical lines.

    Lines end at ``\\n``, ``\\r\\n`` or a lone ``\\r``.  A break at the very
    end does not start another line, so ``''`` gives no lines, ``'h\\n'``
    one line and ``'h\\n\\n'`` two.
    """
    body = F.regexp_replace(content, f"(?:{LINE_BREAK})\\z", "")
    return F.when(
        content.isNull() | (F.length(content) == 0), F.array().cast("array<string>")
    ).otherwise(F.split(body, LINE_BREAK, -1))


def py_strip(text: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()``."""
    return F.regexp_replace(text, f"^{PY_SPACE}+|{PY_SPACE}+\\z", "")


def first_token(text: Column) -> Column:
    """First white-space separated token (``str.split()[0]``), '' if none."""
    return F.regexp_extract(text, f"^{PY_SPACE}*({NOT_PY_SPACE}*)", 1)


def after_last(text: Column, sep: str) -> Column:
    """Text after the last ``sep``; all of it when ``sep`` is absent."""
    return F.substring_index(text, sep, -1)


def is_number(text: Column) -> Column:
    """True when ``text`` (already stripped) is a decimal, exponent or special float."""
    return F.coalesce(text.rlike(NUMBER_PATTERN), F.lit(False))


def to_double(text: Column) -> Column:
    """Convert an ``is_number`` string to a double; NULL for anything else.

    Signed ``nan`` is accepted as NaN, ``inf``/``infinity`` keep their sign.
    """
    low = F.lower(text)
    return (
        F.when(~is_number(text), F.lit(None).cast("double"))
        .when(low.rlike("^[+-]?nan\\z"), F.lit(float("nan")))
        .when(low.rlike("^-inf(inity)?\\z"), F.lit(float("-inf")))
        .when(low.rlike("^\\+?inf(inity)?\\z"), F.lit(float("inf")))
        .otherwise(text.try_cast("double"))
    )


def float_text(value: Column) -> Column:
    """Shortest decimal text of a double that reads back to the same value.

    Finite values always carry a '.' or an exponent (``70.0``, ``1.0E-5``);
    non-finite ones are written ``nan``, ``inf`` and ``-inf``.
    """
    return (
        F.when(F.isnan(value), F.lit("nan"))
        .when(value == float("inf"), F.lit("inf"))
        .when(value == float("-inf"), F.lit("-inf"))
        .otherwise(value.cast("string"))
    )
