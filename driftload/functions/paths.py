"""Column expressions for parsing file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_like,
    substring,
    substring_index,
    when,
)


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def file_date(name: Column | str) -> Column:
    """Parse the date from a file name's ``yyyyMMdd_`` prefix; null if missing or invalid."""
    has_date_prefix = regexp_like(name, lit(r"\A(?!0000)\d{8}_"))
    year = substring(name, 1, 4)
    month = substring(name, 5, 2)
    day = substring(name, 7, 2)
    return when(has_date_prefix, concat_ws("-", year, month, day).try_cast("date"))


def to_sibling_path(path: Column | str, sibling_dir: str) -> Column:
    """Replace the path's last directory with ``sibling_dir``, or prepend it if there is none."""
    parent = regexp_extract(folder(path), r"(?s)\A(.*/)", 1)
    return concat(parent, lit(f"{sibling_dir}/"), file_name(path))
