"""Shared fixtures for the Spark session, temporary folders and input tables."""

import os
from pathlib import Path

import duckdb
import pytest

from enrichflow.session import build_session
from enrichflow.sources.folders import CHECKPOINT_DIR, Folder

# Maps each input table to its nullable columns and whether it allows duplicate rows.
SCHEMA_VARIATIONS = {
    "contacts": (["vanid", "datemodified", "datecreated"], True),
    "sync_history": (
        ["vanid", "dob", "race", "gender", "hub", "active", "date_updated"],
        True,
    ),
    "legacy_history": (["vanid", "race", "date_updated"], True),
    "sync_errors": (["vanid", "error"], True),
    "person_api": (["payload", "error"], False),
    "person_responses": (["elapsed_ms", "payload", "error"], True),
    "person_documents": (["dateofbirth", "selfreportedraces", "customfields"], False),
    "external_ids": (["vanid", "id_type", "external_id"], True),
    "lookup_requests": (["id", "id_type", "expand_fields", "db_code"], False),
    "label_rules": (["old_text", "new_text"], False),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path)


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables, tmp_path_factory):
    """Reorder the small tables and inject nulls and duplicates; identical rows stay identical."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name, (nullable_cols, allows_duplicates) in SCHEMA_VARIATIONS.items():
        null_exprs = ", ".join(
            f"IF(hash(n, '{c}') % 8 = 0, NULL, {c}) AS {c}" for c in nullable_cols
        )
        num_copies_expr = "1 + (hash(n) % 3)::INT" if allows_duplicates else "1"
        duckdb.sql(f"""
            SELECT * EXCLUDE (n, copy_no) REPLACE ({null_exprs})
            FROM (
                SELECT *, unnest(range({num_copies_expr})) AS copy_no
                FROM (SELECT *, hash(original) AS n FROM '{small_tables}/{name}.parquet' original)
            )
            ORDER BY hash(n, copy_no)
            """).write_parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="session", params=["medium_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)
