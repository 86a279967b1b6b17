"""Commands for text collections. A collection is a table with a `text` column."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.cli.commands import (
    FORMAT_ARG,
    OUTPUT_ARG,
    READERS,
    Arguments,
    CommandGroup,
    argument,
)
from tablewright.ml.persistence import save_model
from tablewright.operators.joins import union_labelled
from tablewright.operators.ordering import ascending, with_position
from tablewright.plans.verses.corpus import collect_songs
from tablewright.plans.verses.workbench import (
    analyse_corpus,
    compare_text_classifiers,
    publish_word_cloud,
)
from tablewright.sources.parquet import read_parquet, write_parquet
from tablewright.text import phrases, words
from tablewright.text.scoring import fit_text_scorer

COMMANDS = CommandGroup()

LANGUAGE_ARGS = (
    argument(
        "--lexicon",
        help="Parquet table of form, lemma and is_stop; else only stop lists",
    ),
    argument(
        "--letters", default=words.RUSSIAN_LETTERS, help="character class of a word"
    ),
)


@COMMANDS.add(
    "collect-songs",
    argument("folder"),
    OUTPUT_ARG,
    argument("--artist", default="unknown"),
    argument(
        "--recursive", action="store_true", help="also read the files of inner folders"
    ),
)
def _collect_songs(spark: SparkSession, args: Arguments) -> DataFrame:
    """Combine a folder of text files into one CSV corpus."""
    return collect_songs(spark, args.folder, args.output, args.artist, args.recursive)


@COMMANDS.add(
    "analyse-texts",
    argument("collections", nargs=1, metavar="collection"),
    OUTPUT_ARG,
    FORMAT_ARG,
    *LANGUAGE_ARGS,
    argument("--probe", required=True, help="a word whose nearest words are reported"),
)
def _analyse_texts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank a collection's terms, compute word frequencies and train word embeddings."""
    sentences = words.word_lists(
        _prepare_corpus(spark, args), _load_lexicon(spark, args), args.letters
    )
    return analyse_corpus(sentences, args.output, args.probe)


@COMMANDS.add(
    "word-cloud",
    argument("collections", nargs="+", metavar="collection"),
    OUTPUT_ARG,
    FORMAT_ARG,
    *LANGUAGE_ARGS,
    argument(
        "--terms", type=int, default=phrases.MAX_CLOUD_TERMS, help="size of the cloud"
    ),
)
def _word_cloud(spark: SparkSession, args: Arguments) -> DataFrame:
    """Detect bigram phrases and compute word cloud weights for words and phrases."""
    sentences = words.word_lists(
        _prepare_corpus(spark, args), _load_lexicon(spark, args), args.letters
    )
    return publish_word_cloud(sentences, args.output, args.terms)


@COMMANDS.add(
    "classify-texts",
    argument("collections", nargs=2, metavar="collection", help="labelled 0 and 1"),
    OUTPUT_ARG,
    FORMAT_ARG,
    *LANGUAGE_ARGS,
)
def _classify_texts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compare four binary classifiers trained to distinguish two collections."""
    tokens_df = words.word_rows(
        _prepare_corpus(spark, args), _load_lexicon(spark, args), args.letters
    )
    return compare_text_classifiers(tokens_df, args.output)


@COMMANDS.add(
    "train-text-scorer",
    argument("collections", nargs=2, metavar="collection", help="labelled 0 and 1"),
    OUTPUT_ARG,
    FORMAT_ARG,
    *LANGUAGE_ARGS,
)
def _train_text_scorer(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a binary text classifier, save it to <output>/model and list its term coefficients."""
    scorer = fit_text_scorer(
        _prepare_corpus(spark, args), _load_lexicon(spark, args), args.letters
    )
    save_model(spark, scorer, f"{args.output}/model")
    return scorer.vocabulary.terms


def _prepare_corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    """Union the collections into a labelled corpus with row ids, saved to <output>/documents."""
    text_dfs = (
        READERS[args.format](spark, path).select("text") for path in args.collections
    )
    corpus_df = union_labelled(dict(enumerate(text_dfs)))
    indexed_df = with_position(corpus_df, ascending(*corpus_df.columns), "id")
    return write_parquet(indexed_df, f"{args.output}/documents")


def _load_lexicon(spark: SparkSession, args: Arguments) -> DataFrame:
    return (
        read_parquet(spark, args.lexicon)
        if args.lexicon
        else words.stop_word_lexicon(spark)
    )
