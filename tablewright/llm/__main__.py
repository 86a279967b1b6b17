"""Run a built-in corpus query and write its full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tablewright.llm import queries
from tablewright.runtime.session import build_session
from tablewright.sources.parquet import write_parquet

QUERIES = (
    queries.url_verdicts,
    queries.page_articles,
    queries.quality_scores,
    queries.near_duplicates,
    queries.document_signatures,
    queries.secret_findings,
    queries.personal_findings,
    queries.masked_documents,
    queries.benchmark_resampling,
    queries.resampled_documents,
    queries.resampling_effect,
    queries.source_schedule,
    queries.word_piece_counts,
    queries.bpe_round_trip,
    queries.embedding_neighbours,
    queries.embedding_clusters,
    queries.embedding_centroids,
    queries.cluster_members,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query, write its result as Parquet and print the first rows."""
    parser = argparse.ArgumentParser(prog="tablewright.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.splitlines()[0]
        )
        subparser.add_argument("data", help="folder of <table>.parquet inputs")
        subparser.add_argument("output", help="folder for the result")
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            arg_type = str if parameter.default is None else type(parameter.default)
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, type=arg_type, default=parameter.default)
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query, data_dir, output_dir = (
        options.pop(name) for name in ("query", "data", "output")
    )
    result = query(build_session(f"tablewright {query.__name__}"), data_dir, **options)
    write_parquet(result, output_dir).show(truncate=60)


if __name__ == "__main__":
    main()
