"""Run a corpus operator with its production settings, and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from ledgerlake.llm import plans
from ledgerlake.session import build_session

PLANS = {
    plan.__name__: plan
    for plan in (
        plans.quality_scores,
        plans.toxicity_scores,
        plans.host_verdicts,
        plans.near_duplicates,
        plans.texts_without_repeats,
        plans.source_mix,
        plans.packed_pieces,
        plans.nearest_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments before starting Spark, then run the selected plan."""
    plans_help = "plans:\n" + "\n".join(
        f"  {name:22} {plan.__doc__}" for name, plan in PLANS.items()
    )
    parser = argparse.ArgumentParser(
        "ledgerlake.llm",
        description=__doc__,
        epilog=plans_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("plan", choices=PLANS, metavar="PLAN")
    parser.add_argument(
        "--data", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--result", required=True, help="new folder to write the result to"
    )
    args = parser.parse_args(argv)
    PLANS[args.plan](build_session(), args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
