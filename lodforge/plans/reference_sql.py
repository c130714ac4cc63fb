"""Reference SQL (DuckDB dialect) stating what some jobs return, over views named after the tables.

The text lives in ``sql/<name>.sql`` beside this module; ``{current_buildings}`` and
``{feature_lines}`` are shared sub-queries spliced in where a file names them.
"""

from __future__ import annotations

from importlib import resources

SHARED = ("current_buildings", "feature_lines")
QUERIES = ("assign_tiles", "local_origin", "footprint_history", "resolve_parameters", "ingest_point_files",
           "point_file_catalog", "upsert_city_features", "read_city_features", "resume_reconstruction",
           "filter_objects", "attach_attributes", "footprint_polygon",
           "part_multipolygon", "semantic_surfaces")


def _text(name: str) -> str:
    return resources.files("lodforge.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    parts = {s: _text(s).strip() for s in SHARED}
    return _text(name).format(**parts)


def all_reference_sql() -> dict[str, str]:
    return {q: reference_sql(q) for q in QUERIES}
