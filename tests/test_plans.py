"""Physical plans of the lists: partial top-k, pushed filters, no Python in the hot path."""

import re

import pytest

from shelfrank.plans import jobs

FOLDER = "sf0.001"


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _scan(plan: str, table: str) -> str:
    """The formatted detail block of the scan of ``table``."""
    blocks = re.split(r"\n(?=\(\d+\) )", plan)
    found = [b for b in blocks if "Scan parquet" in b and f"/{table}.parquet" in b]
    assert found, f"no scan of {table}"
    return found[0]


SCOPED = ["top_14d_system", "top_90d_video_system", "returned_system", "new_items_system",
          "new_kids_system", "new_items_branch"]


@pytest.mark.parametrize("name", SCOPED)
def test_per_root_cuts_are_partial_limits(spark, data_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / FOLDER)), capsys)
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", SCOPED + ["top_14d_all", "returned_all", "new_items_all",
                                           "loans_per_title", "loan_titles", "notice_digest"])
def test_no_python_evaluation(spark, data_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, str(data_root / FOLDER)), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


@pytest.mark.parametrize("name,days", [("top_14d_all", "2016-06-17"), ("top_90d_system", "2016-04-02")])
def test_loan_window_reaches_the_scan(spark, data_root, capsys, name, days):
    scan = _scan(_plan(getattr(jobs, name)(spark, str(data_root / FOLDER)), capsys), "circulation")
    assert f"GreaterThan(xact_start,{days}" in scan
    read = re.search(r"ReadSchema: (.*)", scan).group(1)
    for unused in ("usr", "due_date", "create_time", "checkin_scan_time"):
        assert f"{unused}:" not in read


@pytest.mark.parametrize("scoped", [False, True], ids=["consortium", "per_root"])
def test_returned_candidates_are_cut_before_any_exchange(spark, data_root, capsys, scoped):
    from pyspark.sql import functions as F
    from shelfrank.operators import lists as L
    from shelfrank.operators.lookups import all_units_scope
    from shelfrank.sources.catalog import load_catalog
    cat = load_catalog(spark, str(data_root / FOLDER))
    scope = all_units_scope(cat) if scoped else None
    candidates = L.top_per_group(L.checked_in(cat.circulation, scope), L.returned_order(), 800,
                        F.dense_rank)
    tree = _plan(candidates, capsys).split("\n\n")[0]
    lines = [line for line in tree.splitlines()[1:] if re.search(r"\w", line)]
    # Bottom-up, the loans meet a top-k or a partial per-root limit before any exchange.
    ops = [re.sub(r"[^A-Za-z].*", "", line.strip(" :+-")) for line in reversed(lines)]
    exchanges = [i for i, op in enumerate(ops) if op == "Exchange"]
    below = ops[:exchanges[0]] if exchanges else ops
    assert {"WindowGroupLimit", "TakeOrderedAndProject"} & set(below)
