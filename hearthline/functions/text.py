"""String cleaning helpers for labels, codes and headers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace; ``trim`` would leave tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE))


def first_line(text: Column) -> Column:
    """Return the stripped text before the first newline."""
    return strip(F.substring_index(text, "\n", 1))


def last_piece(text: Column, separator: str = ",") -> Column:
    """Return the stripped text after the last separator, such as the state in ``County, State``."""
    return strip(F.substring_index(text, separator, -1))


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros. Longer codes are not truncated, so ``123`` never collides with ``12``."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(width)), "0")


def normalize_label(text: Column, label: str) -> Column:
    """Replace any value containing ``label`` with the label itself."""
    return F.when(text.contains(label), label).otherwise(text)


def normalise_header(header: Column) -> Column:
    """Strip and lowercase a header field, and replace inner spaces with underscores."""
    return F.translate(F.lower(strip(header)), " ", "_")


def normalise_name(name: str) -> str:
    """Normalise a column name like :func:`normalise_header`, removing any leading BOM."""
    return name.removeprefix(BYTE_ORDER_MARK).strip().lower().replace(" ", "_")


def missing_columns_reason(required: Column, header: Column) -> Column:
    """Return a rejection reason listing required columns missing from the header, or null."""
    missing = F.array_except(required, header)
    reason = F.concat(F.lit("missing_column: "), F.array_join(missing, ", "))
    return F.when(F.size(missing) > 0, reason)


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
