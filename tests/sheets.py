"""Small made-up sheets used by several tests (names and figures are invented)."""

from __future__ import annotations

MIGRATION_2010 = [
    ["Migrant stock", "", "", "", "", "", ""],
    ["", "Aland", "Borvia", "Côte Sud", "Other South", "Unidentified*", "TOTAL"],
    ["Aland", "0.0", "1,200", "30*", "5.0", "7.0", "1242.0"],
    ["Borvia", " 400 ", "0.0", "N/A", "10.0", "0.0", "410.0"],
    ["Côte Sud", "N/A", "", "N/A", "", "0.0", "0.0"],
    ["Other South", "20.0", "1.0", "2.0", "0.0", "0.0", "23.0"],
    ["Unidentified*", "3.0", "0.0", "0.0", "0.0", "0.0", "3.0"],
    ["TOTAL", "423.0", "1201.0", "32.0", "15.0", "7.0", "1678.0"],
]

# A value repeated from 2010, a real column lost by position, and a footnote.
MIGRATION_2013 = [
    ["Migrant stock", "", "", "", ""],
    ["", "Aland", "Borvia", "Other South", "World"],
    ["Aland", "0.0", "1200.0", "99.0", "1299.0"],
    ["Borvia", "450.0", "0.0", "99.0", "549.0"],
    ["World", "450.0", "1200.0", "198.0", "1848.0"],
    ["Note: estimates", "", "", "", ""],
]

# Reordered columns, a rounding half, and exponent notation.
REMITTANCE_2010 = [
    ["Remittances", "", "", ""],
    ["", "Borvia", "Aland", "World"],
    ["Aland", "10.005", "0.0", "10.005"],
    ["Borvia", "1e-05", "2.003", "2.00301"],
    ["World", "10.00501", "2.003", "12.00801"],
]

# An unknown destination and no sentinel.
REMITTANCE_2011 = [
    ["Remittances", "", "", "", ""],
    ["", "Aland", "Atlantis", "Borvia", "World"],
    ["Aland", "0.0", "5.0", "7.0", "12.0"],
    ["Borvia", "2.001", "6.0", "0.0", "8.001"],
]

GOLDEN = {
    "migration2010.csv": MIGRATION_2010,
    "migration2013.csv": MIGRATION_2013,
    "remittance2010.csv": REMITTANCE_2010,
    "remittance2011.csv": REMITTANCE_2011,
}


def grid_rows(sheets: dict) -> list[tuple]:
    return [(source, i, cells) for source, rows in sheets.items() for i, cells in enumerate(rows)]


GRID_DDL = "source string, row_no int, cells array<string>"
