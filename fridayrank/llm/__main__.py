"""Run a corpus job: ``python -m fridayrank.llm near_duplicate_groups --input IN --output OUT``."""

import argparse
from collections.abc import Sequence

from fridayrank.llm import jobs
from fridayrank.session import build_session
from fridayrank.storage.table import Table

JOBS = {
    job.__name__: job
    for job in (
        jobs.archive_pages,
        jobs.benchmark_matches,
        jobs.collapsed_documents,
        jobs.document_fingerprints,
        jobs.embedding_duplicates,
        jobs.license_report,
        jobs.near_duplicate_groups,
        jobs.nearest_embeddings,
        jobs.pseudonymized_documents,
        jobs.quality_scores,
        jobs.source_mixture,
        jobs.token_digests,
        jobs.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and write its result to the table ``<output>/<job>``."""
    summaries = [
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    ]
    parser = argparse.ArgumentParser(
        prog="python -m fridayrank.llm",
        description="Prepare a text corpus for training language models.",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = JOBS[args.job]
    job_kwargs = {"output_dir": args.output} if job is jobs.archive_pages else {}
    Table(spark, f"{args.output}/{args.job}").replace(
        job(spark, args.input, **job_kwargs)
    ).show()


if __name__ == "__main__":
    main()
