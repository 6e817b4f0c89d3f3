"""Command line for the end-to-end renewal scoring job.

    python -m encore.plans.run --tables DIR --results DIR [--run-id yyyyMMdd-HHmmss]

Reads the nine tables from ``--tables`` (one ``<name>.parquet`` each), builds
the feature matrices, tunes, selects features, tunes again, refits and scores,
and stores the submission, both trials tables, the importances and the chosen
parameter record under the run id in ``--results``.
"""

from __future__ import annotations

import argparse

from encore.plans.scoring import ScoringSettings, run_scoring
from encore.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--results", required=True, help="root of the run-partitioned result store")
    parser.add_argument("--run-id", default=None, help="run id, yyyyMMdd-HHmmss (default: now)")
    parser.add_argument("--trials", type=int, default=20)
    parser.add_argument("--folds", type=int, default=5)
    parser.add_argument("--trees", type=int, default=100)
    parser.add_argument("--top-k", type=int, default=7)
    parser.add_argument("--direction", choices=["minimize", "maximize"], default="minimize")
    args = parser.parse_args(argv)
    spark = build_session("encore-scoring")
    settings = ScoringSettings(n_trials=args.trials, k_folds=args.folds, n_trees=args.trees, top_k=args.top_k,
                               direction=args.direction)
    submission = run_scoring(spark, args.tables, args.results, args.run_id, settings)
    print(f"scored {submission.count()} template ids")


if __name__ == "__main__":
    main()
