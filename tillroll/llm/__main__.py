"""CLI entry point: ``python -m tillroll.llm`` lists, describes and runs the corpus jobs."""

import sys
from collections.abc import Sequence

from tillroll import cli
from tillroll.llm import jobs


def main(argv: Sequence[str] | None = None) -> int:
    corpus_jobs = {name: getattr(jobs, name) for name in jobs.__all__}
    return cli.main(argv, jobs=corpus_jobs, program="tillroll.llm")


if __name__ == "__main__":
    sys.exit(main())
