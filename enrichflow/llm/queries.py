"""Predefined full-table reports with the signature ``query(spark, data_dir)``.

They read ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), and use each operator's default settings.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichflow.llm.decontamination import find_overlaps
from enrichflow.llm.licenses import COMMON_LICENSE_NAMES, scan_licenses
from enrichflow.llm.lines import build_line_dedup_report
from enrichflow.llm.mixing import round_robin_weights, plan_mix
from enrichflow.llm.passages import build_passage_dedup_report
from enrichflow.llm.quality import build_quality_report, train_quality_model
from enrichflow.llm.secret_scan import find_secrets
from enrichflow.llm.simhash import find_simhash_components
from enrichflow.llm.warc import read_archive, write_archive
from enrichflow.sources.dataset import Dataset
from enrichflow.sources.folders import create_scratch_folder

# Weights assigned to the sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are near-duplicates of an earlier document's."""
    return build_passage_dedup_report(Dataset(spark, data_dir)["documents"])


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate component."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    components = find_simhash_components(Dataset(spark, data_dir)["documents"])
    return components.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules and the trained classifier."""
    dataset = Dataset(spark, data_dir)
    return build_quality_report(
        dataset["documents"],
        train_quality_model(dataset["documents"], dataset["labels"]),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the secret spans of each document, formatted as ``kind:start:end``.

    ``base_sha256`` covers only the pattern-based spans, which never depend on other documents.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(Dataset(spark, data_dir)["documents"]).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and terms; base columns cover the four most common names."""
    licenses = scan_licenses(Dataset(spark, data_dir)["documents"])
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*COMMON_LICENSE_NAMES)
    )
    return licenses.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a 150% mix, using each source at most twice."""
    plan = plan_mix(
        Dataset(spark, data_dir)["documents"], round_robin_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read each back through the index, and return its record metadata."""
    pages = Dataset(spark, data_dir)["pages"]
    archive = create_scratch_folder(spark, "archive")
    write_archive(pages, archive)
    return read_archive(pages, archive).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document match benchmark 10-grams, and from which items."""
    dataset = Dataset(spark, data_dir)
    return find_overlaps(dataset["documents"], dataset["benchmark"]).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near-duplicates of an earlier line in the corpus."""
    return build_line_dedup_report(Dataset(spark, data_dir)["documents"])
