"""Predefined queries over the `documents`, `labels`, `benchmark`, `pages`, `embeddings` tables."""

from collections.abc import Iterable
from dataclasses import replace
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.batches import limit_batch_bytes
from tablewright.llm.bpe import BytePairCodec
from tablewright.llm.centroids import (
    assign_to_clusters,
    cluster_vectors,
    to_integer_vector,
)
from tablewright.llm.crf import SpanTagger, fit_tagger
from tablewright.llm.fingerprints import text_signature
from tablewright.llm.mixing import mix_sources, build_quota_table
from tablewright.llm.personal_data import RULES, mask_personal_data, personal_spans
from tablewright.llm.personal_examples import generate_training_examples
from tablewright.llm.quality import MIN_SCORE, score_quality
from tablewright.llm.randomness import fit_randomness_model, generate_labelled_samples
from tablewright.llm.resampling import Resampler
from tablewright.llm.search import quantise, top_k_search
from tablewright.llm.secret_scan import DETECTORS, RANDOM_KIND, secret_spans
from tablewright.llm.simhash import find_near_duplicate_groups
from tablewright.llm.urls import Rule, classify_urls
from tablewright.llm.vocabularies import (
    read_merge_ranks,
    read_word_pieces,
    resolve_vocabulary_path,
)
from tablewright.llm.word_pieces import token_counts
from tablewright.llm.wrappers import extract_main_text
from tablewright.runtime.storage import materialise
from tablewright.sources.parquet import read_parquet, read_table

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# About one training sequence of 2,048 tokens.
BLOCK_CHARACTERS = 8192
NUM_FOLDS = 5
EMBEDDING_DIM = 64
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_texts(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table of long texts and limit the session's Arrow batch size accordingly."""
    limit_batch_bytes(spark)
    return read_table(spark, data_dir, table_name)


def is_held_out() -> Column:
    """Return whether `doc_id` belongs to the fold held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `doc_id` of each document labelled as high quality, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~is_held_out()).select("doc_id")


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the byte-level BPE codec with a vocabulary of 50,256 tokens."""
    return BytePairCodec(
        read_merge_ranks(resolve_vocabulary_path(BPE_RANKS_FILE, tokenizer_dir))
    )


def build_balanced_mix(docs: DataFrame) -> DataFrame:
    """Run `mix_sources` with `n_chars` as the document size, downweighting oversized sources."""
    block_options = {"size": F.col("n_chars"), "block_size": BLOCK_CHARACTERS}
    quotas = build_quota_table(docs, **block_options)
    num_slots = quotas.agg(F.sum("quota")).first()[0] or 0
    return mix_sources(
        docs, quotas, num_slots, keys=("doc_id", "n_chars"), **block_options
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of the ids and bytes."""
    codec = load_default_codec(tokenizer_dir)
    encoded = read_texts(spark, data_dir).select(
        "doc_id", codec.round_trip("text").alias("trip")
    )
    return encoded.select(
        "doc_id",
        F.expr("length(trip.ids) div 4").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page and compute its length."""
    pages = read_texts(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def classify_page_urls(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Classify each page's URL with `URL_RULES`, falling back to the block list."""
    classified = classify_urls(
        pages.select("page_id", "url"), block_list.select("url"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "listed")


def url_verdicts(
    spark: SparkSession, data_dir: str, block_list: str | None = None
) -> DataFrame:
    """Classify pages by host and path rules, falling back to a Parquet table of blocked `url`s."""
    pages = read_table(spark, data_dir, "pages")
    return classify_page_urls(
        pages, read_parquet(spark, block_list) if block_list else pages.limit(0)
    )


def document_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's signature; the fraction of matching samples estimates similarity."""
    return read_texts(spark, data_dir).select(
        "doc_id", text_signature("text").alias("signature")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of rule matches, and all spans."""
    docs = read_texts(spark, data_dir)
    model = fit_randomness_model(generate_labelled_samples(docs))
    scanned = docs.select("doc_id", secret_spans("text", model).alias("found"))
    kinds = (detector.kind for detector in DETECTORS if detector.kind != RANDOM_KIND)
    summary_exprs = _span_summary_exprs(
        kinds, f"filter(found, s -> s.kind != '{RANDOM_KIND}')"
    )
    return scanned.selectExpr(
        "doc_id", *summary_exprs, _span_count_expr("found", RANDOM_KIND)
    )


def personal_findings(
    spark: SparkSession,
    data_dir: str,
    labelled: str | None = None,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Report PII per document: counts by kind, a digest of rule matches, and all spans.

    The tagger is trained on the Parquet table `labelled`, or on generated examples by default. Its
    spans must reach `min_confidence`; rule matches are always included.
    """
    spans = personal_spans(
        "text", _build_tagger(spark, labelled, min_confidence)
    ).alias("found")
    summary_exprs = _span_summary_exprs(
        (rule.kind for rule in RULES), "filter(found, s -> s.by_rule)"
    )
    return (
        read_texts(spark, data_dir)
        .select("doc_id", spans)
        .selectExpr("doc_id", *summary_exprs)
    )


def masked_documents(
    spark: SparkSession,
    data_dir: str,
    labelled: str | None = None,
    key_file: str | None = None,
    min_confidence: float = 0.0,
) -> DataFrame:
    """Replace each document's `personal_findings` with placeholders and recompute `n_chars`.

    If `key_file` points to a local file holding a secret key, the placeholders include pseudonyms.
    """
    key = Path(key_file).read_bytes() if key_file else None
    masked_text = mask_personal_data(
        "text", _build_tagger(spark, labelled, min_confidence), key
    )
    masked_docs = read_texts(spark, data_dir).withColumn("text", masked_text)
    return masked_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def _build_tagger(
    spark: SparkSession, labelled: str | None, min_confidence: float
) -> SpanTagger:
    examples = (
        read_parquet(spark, labelled) if labelled else generate_training_examples(spark)
    )
    return replace(fit_tagger(examples), min_confidence=min_confidence)


def _span_summary_exprs(kinds: Iterable[str], rule_spans: str) -> list[str]:
    """Build SQL expressions summarising `found` and its rule-matched subset `rule_spans`."""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return [
        *(_span_count_expr(rule_spans, kind) for kind in kinds),
        f"sha2({format_spans(rule_spans)}, 256) AS base_sha256",
        f"{format_spans('found')} AS spans",
    ]


def _span_count_expr(spans: str, kind: str) -> str:
    return f"bigint(size(filter({spans}, s -> s.kind = '{kind}'))) AS n_{kind}"


def benchmark_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if sampled."""
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    return Resampler().rank(docs, read_table(spark, data_dir, "benchmark"))


def resampled_documents(
    spark: SparkSession,
    data_dir: str,
    share: float = Resampler.share,
    seed: int = Resampler.seed,
) -> DataFrame:
    """Sample documents to match the benchmark distribution; return full rows with their rank."""
    target = read_table(spark, data_dir, "benchmark")
    return Resampler(share, seed=seed).draw(read_texts(spark, data_dir), target)


def resampling_effect(
    spark: SparkSession,
    data_dir: str,
    share: float = Resampler.share,
    seed: int = Resampler.seed,
) -> DataFrame:
    """Compute the benchmark's KL divergence from the full, resampled and randomly sampled corpus.

    The random sample holds about as much text as the resampled one, so it serves as the baseline.
    """
    docs = read_texts(spark, data_dir).select("doc_id", "text")
    resampler = Resampler(share, seed=seed)
    target = read_table(spark, data_dir, "benchmark")
    sampled = materialise(resampler.draw(docs, target))
    sampled_chars, total_chars = (
        df.agg(F.sum(F.length("text"))).first()[0] or 0 for df in (sampled, docs)
    )
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(max(total_chars, 1)))
    corpora = {
        "all": docs,
        "drawn": sampled,
        "random": docs.filter(hash_bucket < sampled_chars),
    }
    return resampler.divergences(corpora, target)


def _read_integer_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    vector = to_integer_vector("embedding", scale=64).alias("vector")
    return read_table(spark, data_dir, "embeddings").select("vec_id", vector)


def embedding_centroids(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Return each cluster's centroid, size and inertia, for use with `cluster_members`."""
    vectors = _read_integer_embeddings(spark, data_dir)
    return cluster_vectors(vectors, EMBEDDING_DIM, k, key="vec_id").clusters


def cluster_members(
    spark: SparkSession, data_dir: str, centroids: str | None = None
) -> DataFrame:
    """Assign each vector to its nearest centroid, using saved `centroids` or fitting new ones."""
    clusters = (
        read_parquet(spark, centroids)
        if centroids
        else embedding_centroids(spark, data_dir)
    )
    return assign_to_clusters(_read_integer_embeddings(spark, data_dir), clusters).drop(
        "vector"
    )


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 16) -> DataFrame:
    """Return each vector's cluster and squared distance, with inertias and the centroid digest."""
    clustering = cluster_vectors(
        _read_integer_embeddings(spark, data_dir), EMBEDDING_DIM, k, key="vec_id"
    )
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(clustering.inertia).cast("bigint").alias("inertia"),
        F.expr("sha2(array_join(centroid, ','), 256)").alias("centroid_sha256"),
    )
    enriched = clustering.members.join(F.broadcast(clusters), "cluster")
    return enriched.select(*clustering.members.columns, *clusters.columns[1:])


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the top `k` neighbours by inner product of each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), quantise("embedding", scale=1024).alias("vector")
    )
    neighbours = top_k_search(
        vectors.filter("id % 100 = 0"), vectors, k, exclude_self=True
    )
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched word pieces, and untokenisable words."""
    pieces = read_word_pieces(resolve_vocabulary_path(PIECE_MODEL_FILE, tokenizer_dir))
    counts = token_counts("text", pieces).alias("counts")
    return (
        read_texts(spark, data_dir)
        .select("doc_id", counts)
        .select("doc_id", "counts.*")
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the balanced training stream."""
    docs = read_table(spark, data_dir, "documents")
    sizes = docs.select(
        "doc_id", "source", F.length("text").cast("bigint").alias("n_chars")
    )
    return build_balanced_mix(materialise(sizes))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on the positive labels of four of the five folds."""
    scored, _ = score_quality(
        read_texts(spark, data_dir), read_trusted_ids(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
