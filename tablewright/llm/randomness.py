"""Distinguish random strings from ordinary identifiers with character-level Markov models."""

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import as_text
from tablewright.runtime.frames import union_all

# Characters used in keys and identifiers. One extra state represents the start of a string.
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
START_STATE = len(ALPHABET)
ASCII_TO_STATE = np.array(
    [ALPHABET.find(chr(code)) % (START_STATE + 1) for code in range(128)]
)
# Smoothing weights: transitions are interpolated with unigram frequencies, and those with a
# uniform distribution, so that a single unseen bigram cannot decide the classification.
FREQUENCY_SHARE = 0.25
UNIFORM_SHARE = 0.05

MAX_SAMPLES = 2000
WORDS_PER_IDENTIFIER = 4
# Words that are common in the names of variables, settings and files.
IDENTIFIER_WORDS = """
    access account address application backup buffer build cache check class client column command
    config connection context count create customer data default delete directory display document
    download error event example export factory field file filter format function get group handler
    header image index input item job json key layout length library link list load local lookup
    manager max message method model module name network number object option output package page
    parser path policy project property public query queue read record request response result
    search security service session set settings size source start status stream string support
    system table task template test text timeout type update user value version view window work
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log transition probabilities, indexed by style, previous state and next state."""

    random: np.ndarray
    ordinary: np.ndarray

    def log_ratio(self, candidate: str) -> float:
        """Return the log-likelihood ratio, in nats, of the best random to best ordinary style."""
        states = ASCII_TO_STATE[
            np.frombuffer(f" {candidate}".encode("ascii", "replace"), np.uint8)
        ]
        transitions, counts = np.unique(
            states[:-1] * (START_STATE + 1) + states[1:], return_counts=True
        )
        random_log_prob, ordinary_log_prob = (
            (log_probs.reshape(len(log_probs), -1)[:, transitions] @ counts).max()
            for log_probs in (self.random, self.ordinary)
        )
        return float(random_log_prob - ordinary_log_prob)


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a first-order Markov chain per `style` on the `sample` strings, labelled by `is_random`.

    Spark counts the transitions of all samples; only those counts, at most 68 x 68 per style, are
    collected. Rows containing nulls are skipped. Both labels must be present.
    """
    cleaned = F.regexp_replace(F.concat(F.lit(" "), "sample"), f"[^{ALPHABET}]+", " ")
    bigrams = F.explode(F.regexp_extract_all(cleaned, F.lit("(?=(..))"))).alias("step")
    transitions = samples.select("is_random", "style", bigrams).dropna()
    counts = {True: {}, False: {}}
    for is_random, style, bigram, count in (
        transitions.groupBy(transitions.columns).count().collect()
    ):
        matrix = counts[is_random].setdefault(
            style, np.zeros((START_STATE + 1, START_STATE + 1))
        )
        matrix[ASCII_TO_STATE[ord(bigram[0])], ASCII_TO_STATE[ord(bigram[1])]] += count
    if not all(counts.values()):
        raise ValueError("The samples must include both random and ordinary strings")
    return RandomnessModel(
        *(_log_transition_probs(list(styles.values())) for styles in counts.values())
    )


def _log_transition_probs(count_matrices: list[np.ndarray]) -> np.ndarray:
    counts = np.stack(count_matrices)
    unigram_probs = counts.sum(axis=1, keepdims=True) / counts.sum(
        axis=(1, 2), keepdims=True
    )
    unigram_probs = (1 - UNIFORM_SHARE) * unigram_probs + UNIFORM_SHARE / (
        START_STATE + 1
    )
    transition_probs = (counts + unigram_probs) / (
        counts.sum(axis=2, keepdims=True) + 1
    )
    return np.log(
        (1 - FREQUENCY_SHARE) * transition_probs + FREQUENCY_SHARE * unigram_probs
    )


def generate_labelled_samples(
    docs: DataFrame, text: str = "text", limit: int = MAX_SAMPLES
) -> DataFrame:
    """Generate up to `limit` training samples per style for a corpus without labelled secrets.

    Ordinary samples are phrases from the corpus and from a list of programming words, formatted in
    common identifier styles. Random samples are hashes in common key encodings.
    """
    ids = docs.sparkSession.range(limit, numPartitions=1)
    vocabulary = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    word_hashes = (
        F.xxhash64("id", F.lit(position)) for position in range(WORDS_PER_IDENTIFIER)
    )
    words = F.array(*(vocabulary[F.pmod(h, F.size(vocabulary))] for h in word_hashes))
    phrases = {
        "code": ids.select(words.alias("words")),
        "corpus": _sample_phrases(docs, text, limit),
    }
    digest = F.sha2(F.col("id").cast("string"), 256)
    return union_all(
        [
            *(
                _explode_styles(
                    df, _identifiers_by_style(F.col("words")), False, source
                )
                for source, df in phrases.items()
            ),
            _explode_styles(ids, _fillers_by_style(digest), False, "hash"),
            _explode_styles(ids, _random_keys_by_style(digest), True, "hash"),
        ]
    )


def _sample_phrases(docs: DataFrame, text: str, limit: int) -> DataFrame:
    """Extract a few consecutive plain words from each of up to `limit` sampled documents."""
    texts = docs.select(as_text(text).alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled = texts.filter(F.col("draw") % max(1, docs.count() // limit) == 0)
    plain_words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/=-])[A-Za-z][a-z]{0,39}(?![\w+/=-])"), 0
    )
    start = (
        F.pmod(
            F.hash("draw"), F.greatest(F.size("plain") - WORDS_PER_IDENTIFIER, F.lit(1))
        )
        + 1
    )
    phrases = sampled.select("draw", plain_words.alias("plain")).select(
        "draw",
        F.transform(F.slice("plain", start, WORDS_PER_IDENTIFIER), F.lower).alias(
            "words"
        ),
    )
    return phrases.filter("size(words) > 0").distinct().orderBy("draw").limit(limit)


def _identifiers_by_style(words: Column) -> dict[str, Column]:
    pascal_case = F.array_join(F.transform(words, F.initcap), "")
    number = F.pmod(F.hash(words), F.lit(2100)).cast("string")
    return {
        "joined": F.array_join(words, ""),
        "shouted": F.upper(F.array_join(words, "")),
        "camel": pascal_case,
        "snake": F.array_join(words, "_"),
        "constant": F.upper(F.array_join(words, "_")),
        "path": F.concat_ws("/", words, number, F.array_join(words, "-")),
        "mixed": F.concat_ws(
            "_", F.concat(pascal_case, number), F.upper(words[0]), number
        ),
    }


def _fillers_by_style(hex_digest: Column) -> dict[str, Column]:
    """Build long numbers, dates, and repeated characters as found in separators or placeholders."""
    position = F.pmod(F.hash(hex_digest), F.lit(len(ALPHABET))) + 1
    return {
        "number": F.translate(hex_digest, "abcdef", "-/_"),
        "repeated": F.repeat(F.substring(F.lit(ALPHABET), position, 1), 20),
    }


def _random_keys_by_style(hex_digest: Column) -> dict[str, Column]:
    base64 = F.base64(F.unhex(hex_digest))
    base36 = F.regexp_replace(base64, "[^A-Z0-9]", "")
    return {
        "hex": hex_digest,
        "upper_hex": F.upper(hex_digest),
        "base64": base64,
        "base64url": F.translate(base64, "+/=", "-_"),
        "upper_base36": base36,
        "base36": F.lower(base36),
    }


def _explode_styles(
    df: DataFrame, styles: dict[str, Column], is_random: bool, source: str
) -> DataFrame:
    structs = (
        F.struct(sample.alias("sample"), F.lit(f"{source} {name}").alias("style"))
        for name, sample in styles.items()
    )
    return df.select(F.inline(F.array(*structs)), F.lit(is_random).alias("is_random"))
