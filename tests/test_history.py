import os

import pandas as pd

from workflux.plans.change_log_steps import change_log_monthly_by_section
from workflux.plans.reports import turnaround_over_target_by_priority
from workflux.plans.tickets import read_ticket_work_items


def _brute_transitions(folder):
    items = pd.read_parquet(os.path.join(folder, "ticket_items.parquet"),
                            columns=["run_id", "page_no", "page_pos", "item_ord", "GUID", "Status"])
    runs = pd.read_parquet(os.path.join(folder, "refresh_runs.parquet"))
    ok = sorted(runs[(runs.feed == "tickets") & (runs.status == "success")].run_id)
    items = items[items.run_id.isin(ok) & items.GUID.notna()]
    first = items.sort_values(["run_id", "page_no", "page_pos", "item_ord"]).groupby(["run_id", "GUID"]).head(1)
    state = {(r.run_id, r.GUID): r.Status for r in first.itertuples()}
    out = set()
    for prev, cur in zip(ok, ok[1:]):
        for (run, key), status in state.items():
            if run == cur and (prev, key) in state:
                old = state[(prev, key)]
                old_v = None if pd.isna(old) else old
                new_v = None if pd.isna(status) else status
                if old_v != new_v:
                    out.add((cur, prev, key, old_v, new_v))
    return out


def test_turnaround_over_target_matches_recount(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    targets = {r.priority: r.target_days for r in pd.read_parquet(os.path.join(folder, "priority_targets.parquet")).itertuples()}
    expected = {}
    for r in read_ticket_work_items(spark, folder).select("closing_date", "priority", "work_days_duration").collect():
        if r.closing_date and r.work_days_duration is not None and r.priority in targets:
            counts = expected.setdefault((r.closing_date.strftime("%Y-%m"), r.priority), [0, 0])
            counts[0] += 1
            counts[1] += r.work_days_duration > targets[r.priority]
    got = turnaround_over_target_by_priority(spark, folder).collect()
    assert {(r.month.strftime("%Y-%m"), r.priority): [r.closed_tickets, r.over_target] for r in got} == expected


def test_change_log_months_count_every_discipline(spark, tmp_path):
    # A made-up sheet: one change noted under two disciplines, and one later change.
    cells = [["", "Семейство", "Раздел", "Описание изменения", "Ответственный"],
             ["05.06.2024", "door", "АР", "wider", "Ann Lee"], ["05.06.2024", "door", "КР", "wider", "Ann Lee"],
             ["07.07.2024", "pump", "АР", "new", "Ann Lee"]]
    spark.createDataFrame(list(enumerate(cells)), "row_no long, cells array<string>").write.parquet(f"{tmp_path}/family_change_grid.parquet")
    got = change_log_monthly_by_section(spark, str(tmp_path)).collect()
    assert sum(r.changes for r in got) == 3 and sum(r.families for r in got if r.month.month == 7) == 1
