"""Run one job from the command line and write its result as Parquet.

    python -m encore tag_top_tracks /data/music /tables/tag_top_tracks [--param limit=100]

Jobs are the functions of ``encore.plans`` taking (spark, base, ...).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import encore.plans
from encore.session import build_session


def jobs() -> dict:
    found = {}
    for mod in pkgutil.iter_modules(encore.plans.__path__):
        module = importlib.import_module(f"encore.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "base"] and not name.startswith("_"):
                found[name] = fn
    return found


def _value(text: str, annotation: str):
    """A parameter given as text, read as the job's signature declares it; lists are separated by commas."""
    if "Sequence" in annotation or "list" in annotation:
        return [x.strip() for x in text.split(",")]
    if "bool" in annotation:
        return {"true": True, "false": False}[text.lower()]
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m encore", description="Run one encore job.")
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("base", help="folder holding the raw <table>.parquet datasets")
    parser.add_argument("out", help="where to write the result (Parquet, replaced)")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    result = jobs()[args.job](spark, args.base, **{
        k: _value(v, str(inspect.signature(jobs()[args.job]).parameters[k].annotation)) for k, v in params.items()})
    result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
