"""Queries that run each operator on a full corpus table with production settings."""

from pyspark.sql import DataFrame, SparkSession

from chalkline.llm.chat_format import (
    TURNS_PER_PART,
    format_parts,
    parse_formatted_parts,
)
from chalkline.llm.chat_layouts import normalize_turns
from chalkline.llm.corpus import HOLDOUT_PREDICATE, read_table, get_table_path
from chalkline.llm.decontamination import find_leaks
from chalkline.llm.exact_dedup import ExactDeduplicator
from chalkline.llm.language import identify_languages, train_language_model
from chalkline.llm.lexical_search import search_documents
from chalkline.llm.pieces import load_piece_model
from chalkline.llm.quality import evaluate_quality
from chalkline.llm.sharding import RECORD_SIZE, assign_shards
from chalkline.llm.simhash import cluster_near_duplicates
from chalkline.llm.substring_dedup import remove_repeated_passages
from chalkline.llm.tokenizing import encode_documents
from chalkline.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity_model,
)
from chalkline.llm.turn_parts import with_parts
from chalkline.llm.url_filter import UrlRule, has_min_visible_words, classify_urls
from chalkline.operators.frames import aggregate, project
from chalkline.operators.joins import join_lookup
from chalkline.storage.scratch import new_scratch_dir, settle

N_SHARDS = 40

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its path template's purity.

    Labels come from page content: `wanted` is true if the page has enough visible words.
    """
    pages = read_table(spark, source_dir, "pages")
    return classify_urls(
        project(pages, "page_id", "url", wanted=has_min_visible_words("html")),
        URL_RULES,
    )


def corpus_toxicity_model(spark: SparkSession, source_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, source_dir, "labels").filter(f"NOT {HOLDOUT_PREDICATE}")
    return train_toxicity_model(read_table(spark, source_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the holdout set from training."""
    docs = read_table(spark, source_dir, "documents")
    return score_toxicity(docs, corpus_toxicity_model(spark, source_dir)).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {THRESHOLD}) AS predicted",
    )


def piece_encodings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, then decode them as a round-trip check."""
    return encode_documents(
        read_table(spark, source_dir, "documents"), load_piece_model()
    )


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language, excluding the holdout set from training."""
    docs = read_table(spark, source_dir, "documents")
    model = train_language_model(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and maximum overlap."""
    docs = read_table(spark, source_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, source_dir, "benchmark"))
    leak_stats = aggregate(leaks, ["doc_id"], n_leaks="count(*)", best="max(overlap)")
    return project(
        join_lookup(docs.select("doc_id"), leak_stats, ["doc_id"]),
        "doc_id",
        contaminated="n_leaks IS NOT NULL",
        n_items="coalesce(n_leaks, 0)",
        overlap="coalesce(best, 0)",
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest doc_id in its near-duplicate component."""
    return cluster_near_duplicates(
        read_table(spark, source_dir, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passage_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove repeated passages; return per-document word counts and the remaining text's digest."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return project(
        cleaned, "doc_id", "n_words", "n_removed", kept_sha256="sha2(kept_text, 256)"
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the row retained for that group."""
    input_path = get_table_path(source_dir, "documents")
    state_dir = new_scratch_dir(spark, "exact-dedup")
    groups = ExactDeduplicator(spark, input_path, state_dir).catch_up()
    output_columns = ("doc_id", "keep_id", "group_size", "kept")
    return project(groups, *output_columns, text_sha256="lower(hex(sha256))")


def shard_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and keeping duplicates adjacent."""
    records = project(
        read_table(spark, source_dir, "documents"),
        "doc_id",
        size=RECORD_SIZE,
        text_crc32="crc32(coalesce(text, ''))",
        text_hash="xxhash64(coalesce(text, ''))",
    )
    sharded = assign_shards(records, N_SHARDS, key="text_hash", size="size")
    output_columns = ("doc_id", "size", "text_crc32", "'bytes' AS law", "shard", "slot")
    return project(sharded, *output_columns, grown_shard="int(NULL)")


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text statistics and quality result for its language and source."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, source_dir, "documents"))
    return results.select("doc_id", *stat_columns, "base_failed", "kept", "distance")


def benchmark_rankings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 10 matching documents for each benchmark item."""
    docs, items = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    return search_documents(docs, items, k=10)


def chat_digests(records: DataFrame) -> DataFrame:
    """Format chat records, parse the output back, and compute digests per conversation.

    Partial digests cannot be merged, so multi-part conversations are regrouped before hashing.
    Single-part conversations are shuffled only once.
    """
    turns = with_parts(normalize_turns(records), TURNS_PER_PART)
    conversations = aggregate(turns, ["conv_id"], is_long="min(part) < max(part)")
    multi_part_ids = settle(conversations.filter("is_long").select("conv_id"))
    multi_part = aggregate(
        _format_and_parse(join_lookup(turns, multi_part_ids, ["conv_id"], "left_semi")),
        ["conv_id"],
        n_turns="sum(n_turns)",
        formatted_chars="sum(formatted_chars)",
        parts="sort_array(collect_list(struct(part, said, trained)))",
    )
    concat_exprs = {
        name: f"concat_ws('', parts.{name})" for name in ("said", "trained")
    }
    single_part = _format_and_parse(
        join_lookup(turns, multi_part_ids, ["conv_id"], "left_anti")
    ).drop("part")
    return single_part.unionByName(
        project(multi_part, "* EXCEPT (parts)", **concat_exprs)
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(said, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )


def _format_and_parse(turns: DataFrame) -> DataFrame:
    return project(
        parse_formatted_parts(format_parts(turns)),
        "conv_id",
        "part",
        n_turns="bigint(size(turns))",
        formatted_chars="bigint(length(formatted))",
        said=r"concat_ws('', transform(turns, it -> it.role || '\n' || it.text || '\n'))",
        trained="concat_ws('', loss_texts)",
    )
