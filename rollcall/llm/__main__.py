"""Run a single corpus job on a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollcall.llm import jobs
from rollcall.session import build_session

JOBS = [
    jobs.toxicity_scores,
    jobs.similar_lines,
    jobs.simhash_classes,
    jobs.repeated_passages,
    jobs.language_model_scores,
    jobs.sentence_piece_ids,
    jobs.packed_pieces,
    jobs.embedding_duplicates,
    jobs.nearest_embeddings,
    jobs.archived_pages,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, and save or preview its result."""
    parser = argparse.ArgumentParser(prog="rollcall.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the stored tables"
        )
        subparser.add_argument(
            "--save", help="new folder for the result, instead of a preview"
        )
    arguments = parser.parse_args(argv)

    result_df = arguments.job(
        SparkSession.getActiveSession() or build_session(), arguments.data
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
