"""Command-line interface for the text jobs: ``python -m kerbside.llm JOB DATA_DIR [options]``."""

from collections.abc import Sequence

from kerbside import cli
from kerbside.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    cli.main(
        argv,
        cli.build_jobs_parser(
            JOBS, "kerbside.llm", "Jobs that prepare text for language-model training."
        ),
    )


if __name__ == "__main__":
    main()
