"""What a delivered file's path says: folder, stem, measure and year.

Both the measure and the year come from the file stem (the name without folders
and extension), so a folder called ``migration`` does not route every file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlake.schemas import MEASURES


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    return F.regexp_extract(_as_col(path), r"([^/]*)\z", 1)


def folder(path: Column | str) -> Column:
    """The path up to and including its last '/', or '' for a bare name."""
    return F.regexp_extract(_as_col(path), r"\A(.*/)?[^/]*\z", 1)


def file_stem(path: Column | str) -> Column:
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def without_extension(path: Column | str) -> Column:
    """Folders and stem: the path with the extension of its last component removed."""
    return F.concat(folder(path), file_stem(path))


def measure_of(stem: Column | str) -> Column:
    """'migration' if the stem contains it, else 'remittance' if it does, else NULL."""
    s = _as_col(stem)
    out = F.lit(None).cast("string")
    for m in reversed(MEASURES):
        out = F.when(s.contains(m), F.lit(m)).otherwise(out)
    return out


def year_of(stem: Column | str) -> Column:
    """The stem's last four characters as an int, NULL when they are not four digits."""
    tail = F.substring(_as_col(stem), -4, 4)
    return F.when(tail.rlike(r"\A[0-9]{4}\z"), tail.cast("int"))


def date_of(stem: Column | str) -> Column:
    """1 January of the stem's year."""
    return F.make_date(year_of(stem), F.lit(1), F.lit(1))
