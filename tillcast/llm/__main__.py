"""Command-line interface: run a text operator on an input folder and save the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillcast.llm import queries
from tillcast.session import local_session, get_or_create_session

JOBS = (
    queries.page_main_text,
    queries.document_quality,
    queries.near_duplicate_groups,
    queries.benchmark_overlap,
    queries.secret_findings,
    queries.formatted_conversations,
    queries.language_model_scores,
    queries.packed_sequences,
    queries.stored_token_ids,
    queries.document_shards,
    queries.vector_codes,
    queries.compressed_embeddings,
    queries.infilling_examples,
    queries.infilling_token_ids,
    queries.byte_pair_round_trip,
)
_OPTIONS = {
    "tokenizer_dir": {
        "metavar": "FOLDER",
        "help": "default: the variable TOKENIZER_DIR",
    },
    "output": {
        "metavar": "URI",
        "help": "a new folder for the files that the job writes",
    },
    "tools_file": {
        "metavar": "URI",
        "help": "a JSON object with each tool's argument schema",
    },
    "n_shards": {"type": int, "metavar": "N", "help": "the number of shards"},
    "codebooks_file": {
        "required": True,
        "metavar": "URI",
        "help": "read, or written if absent",
    },
    "seed": {"type": int, "metavar": "N", "help": "another seed gives other cuts"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and save or print its result."""
    parser = argparse.ArgumentParser(prog="tillcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="the folder of the input tables, as a path or URI"
        )
        subparser.add_argument(
            "--local", type=int, metavar="N", help="run on so many local cores"
        )
        subparser.add_argument(
            "--save", metavar="URI", help="a new folder for the result"
        )
        for name in list(inspect.signature(job).parameters)[2:]:
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(flag, default=argparse.SUPPRESS, **_OPTIONS[name])
    options = vars(parser.parse_args(argv))
    job, cores, save_path = (options.pop(name) for name in ("job", "local", "save"))
    result = job(local_session(cores) if cores else get_or_create_session(), **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()


if __name__ == "__main__":
    main()
