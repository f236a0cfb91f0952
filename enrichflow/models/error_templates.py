"""Template mining that groups error messages into a small set of patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichflow.functions.statuses import is_failure, message_status
from enrichflow.operators.balance import salted_join
from enrichflow.sources.folders import stage_in_scratch

WILDCARD = "<*>"

# A token position is variable if it has at least MIN_VARIANTS distinct tokens. A token found in at
# least MIN_FIXED_SHARE of the messages at that position is still treated as constant text.
MIN_VARIANTS = 5
MIN_FIXED_SHARE = 0.1


def collect_error_messages(errors: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``error`` of every error table row and every distinct failed response."""
    failed_df = responses.filter(is_failure(F.col("status"))).select(
        "response_id", "error"
    )
    return errors.select("error").unionByName(failed_df.distinct().select("error"))


def learn_templates(messages: DataFrame) -> DataFrame:
    """Return one row per template with its status, ``cause``, ``messages`` count and ``example``.

    Numbers and quoted strings are masked first, which collapses most messages. The remaining
    variables are inferred: among messages with the same first token and token count, rare tokens at
    high-cardinality positions become wildcards. The cause is the template's first line, so it is
    shared by templates that differ only in later lines. A null message has the template ``""``.
    """
    text = F.coalesce("error", F.lit(""))
    shortest_message = F.min(
        F.struct(F.length(text).alias("length"), text.alias("text"))
    )
    masked_df = stage_in_scratch(
        messages.groupBy(_mask_literals(text).alias("masked"))
        .agg(F.count("*").alias("messages"), shortest_message.alias("example"))
        .withColumn("text_id", F.unhex(F.sha2("masked", 256))),
        "masked-messages",
    )

    def mask_variable(token: Column, position: Column) -> Column:
        return F.when(
            F.array_contains("variable_places", position), WILDCARD
        ).otherwise(token)

    template = F.transform(F.split("masked", " "), mask_variable)
    return (
        masked_df.join(_find_variable_positions(masked_df), "text_id", "left")
        .groupBy(F.array_join(template, " ").alias("template"))
        .agg(
            F.sum("messages").alias("messages"),
            F.min("example")["text"].alias("example"),
        )
        .select(
            message_status(F.col("template")).alias("status"),
            F.regexp_extract("template", r"\A[^\r\n]*", 0).alias("cause"),
            "template",
            "messages",
            "example",
        )
    )


def _mask_literals(text: Column) -> Column:
    """Mask quoted strings, even if unterminated, and all numbers except a leading status code."""
    quotes_masked = F.regexp_replace(text, r'"[^"]*+"?', f'"{WILDCARD}"')
    numbers_masked = F.regexp_replace(
        quotes_masked, r"(?!\A[0-9]{3} )(?<![0-9])[0-9]+", WILDCARD
    )
    return F.trim(F.regexp_replace(numbers_masked, r"[ \t]+", " "))


def _find_variable_positions(masked_df: DataFrame) -> DataFrame:
    """Return the positions of variable tokens for each ``text_id`` that has any."""
    tokens = F.split("masked", " ")
    tokens_df = masked_df.select(
        "text_id",
        "messages",
        tokens[0].alias("first_word"),
        F.array_size(tokens).alias("length"),
        F.posexplode(tokens).alias("place", "word"),
    )
    position_keys = ["first_word", "length", "place"]
    token_counts_df = tokens_df.groupBy(*position_keys, "word").agg(
        F.sum("messages").alias("uses")
    )
    variable_positions_df = (
        token_counts_df.groupBy(position_keys)
        .agg(F.count("*").alias("variants"), F.sum("uses").alias("total"))
        .filter(F.col("variants") >= MIN_VARIANTS)
    )
    rare_tokens_df = salted_join(
        token_counts_df, variable_positions_df, position_keys, "inner"
    ).filter(F.col("uses") < MIN_FIXED_SHARE * F.col("total"))
    matched_df = salted_join(
        tokens_df,
        rare_tokens_df.select(*position_keys, "word"),
        [*position_keys, "word"],
        "left_semi",
    )
    return matched_df.groupBy("text_id").agg(
        F.collect_list("place").alias("variable_places")
    )
