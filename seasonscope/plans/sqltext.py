"""Loads the DuckDB statements that restate job results, kept as .sql files beside the jobs."""

import os

_HERE = os.path.dirname(__file__)


def read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as f:
        return f.read()


# Deliveries, manifests, record counts and page failures.
COMPLETENESS_SQL = read("completeness.sql")
# Accepted records, first-wins titles, tag pairs, air starts, seasons and tag dimensions.
CATALOGUE_SQL = COMPLETENESS_SQL + ";\n" + read("catalogue.sql")
