"""Reports and checks against plain recounts, over a small data set and over made-up rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import builders as B
from workflux import schemas
from workflux.plans import change_log_steps, quality, reports, ticket_steps
from workflux.plans.changelog import change_log_stages, change_log_work_items
from workflux.plans.tickets import read_ticket_work_items
from workflux.schemas import TARGET_COLUMNS
from workflux.settings import FINISHED_STATUSES
from workflux.sources.landing import read_current_landing, site_users_scan
from workflux.sources.tables import read_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def batch(spark, folder):
    """The ticket batch of the small data set."""
    return read_ticket_work_items(spark, folder).collect()


def store(folder, **tables):
    """A data folder of made-up tables."""
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def landing(spark, folder, tickets):
    started = dt.datetime(2024, 6, 1, 6)
    log = B.runs(spark, [tuple({"run_id": 1, "feed": "tickets", "status": "success", "started_at": started}.get(f.name) for f in schemas.REFRESH_RUNS.fields)])
    return store(folder, ticket_items=B.items(spark, tickets), refresh_runs=log)


def month(time):
    return time.date().replace(day=1)


def test_open_backlog(spark, folder, batch):
    own = defaultdict(list)
    for r in batch:
        if r.status not in FINISHED_STATUSES:
            own[r.responsible].append(r.created)
    expected = {k: (len(v), min((c for c in v if c), default=None)) for k, v in own.items()}
    assert {r.responsible: (r.open_tickets, r.oldest_created) for r in reports.open_backlog_by_responsible(spark, folder).collect()} == expected and expected


def test_feed_row_counts(spark, folder, batch):
    got = {(r.feed, r.stage): r.rows for r in reports.feed_row_counts(spark, folder).collect()}
    stages = change_log_stages(read_table(spark, folder, "family_change_grid"))
    families = {"extracted": stages.extracted, "distinct": stages.distinct, "before_key_dedupe": stages.before_key_dedupe, "produced": stages.produced}
    tickets = {"extracted": read_current_landing(spark, folder), "users": site_users_scan(spark, folder), "directory": read_table(spark, folder, "staff_directory")}
    expected = {("families", k): v.count() for k, v in families.items()} | {("tickets", k): v.count() for k, v in tickets.items()}
    assert got == expected | {("tickets", "produced"): len(batch)}


def test_turnaround(spark, folder, batch):
    months, groups = defaultdict(list), defaultdict(list)
    for r in batch:
        if r.work_days_duration is not None:
            groups[r.discipline_group].append(r.work_days_duration)
            if r.closing_date:
                months[r.type_request_group, month(r.closing_date)].append(r.work_days_duration)
    got = {(r.type_request_group, r.month): (r.tickets, r.mean_days) for r in reports.monthly_turnaround_by_group(spark, folder).collect()}
    assert got == {k: (len(v), pytest.approx(sum(v) / len(v))) for k, v in months.items()} and got
    found = reports.turnaround_quantiles_by_group(spark, folder).collect()
    assert {r.discipline_group: r.tickets for r in found} == {k: len(v) for k, v in groups.items()}
    for r in found:
        days = groups[r.discipline_group]
        for share, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in days and sum(d < value for d in days) <= share * len(days) <= sum(d <= value for d in days)


def test_open_ticket_aging(spark, folder, batch):
    started = max((r.run_id, r.started_at) for r in read_table(spark, folder, "refresh_runs").collect() if r.feed == "tickets" and r.status == "success")[1]
    got = reports.open_ticket_aging(spark, folder).collect()
    assert Counter((r.guid, r.created, r.as_of) for r in got) == Counter((r.guid, r.created, started) for r in batch if r.created and r.status not in FINISHED_STATUSES)
    ages = [r.age_work_days for r in sorted(got, key=lambda r: r.created) if r.created < started and r.age_work_days is not None]
    assert ages == sorted(ages, reverse=True) and ages[0] > 0


def test_union_feeds(spark, folder, batch):
    changes = change_log_work_items(read_table(spark, folder, "family_change_grid")).collect()
    rows = reports.union_feeds(spark, folder).collect()
    value = lambda r, c: r[c] if c in r.__fields__ else None
    expected = [(feed, *(value(r, c) for c in TARGET_COLUMNS)) for feed, part in (("tickets", batch), ("families", changes)) for r in part]
    assert Counter(map(tuple, rows)) == Counter(expected)


def test_family_changes(spark, folder):
    own = defaultdict(list)
    for r in change_log_work_items(read_table(spark, folder, "family_change_grid")).collect():
        own[r.responsible, r.closing_date and month(r.closing_date)].append(r.short_description)
    got = {(r.responsible, r.month): (r.changes, r.families) for r in change_log_steps.family_changes_by_assignee(spark, folder).collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in own.items()} and got


def test_status_upsert(spark, folder):
    first = {}
    for r in read_current_landing(spark, folder).orderBy("src_ord").collect():
        first.setdefault(r.GUID, (r.Status, r.comment))
    first.pop(None, None)
    before = {r.guid: r for r in read_table(spark, folder, "work_items").collect()}
    got = {r.guid: r for r in reports.keyed_status_upsert(spark, folder).collect()}
    assert got.keys() == before.keys() | first.keys()
    for key, r in got.items():
        old = before.get(key)
        assert (r.status, r.comment) == (first[key] if key in first else (old.status, old.comment))
        assert r.title == (old.title if old else None)


def test_csv_keeps_odd_text(spark, tmp_path):
    made_up = [("a", 'say "hi", then\nleave', "x"), ("b", "back\\slash; tab\t", None), ("c", "№ 5 — ё", " padded ")]
    rows = [tuple({"guid": g, "title": t, "comment": c, "created": dt.datetime(2024, 6, 3, 4, 5, 6)}.get(f.name) for f in schemas.WORK_ITEMS.fields) for g, t, c in made_up]
    items = spark.createDataFrame(rows, schemas.WORK_ITEMS)
    source = store(tmp_path, work_items=items)
    expected = sorted(map(tuple, items.select(*TARGET_COLUMNS).collect()))
    assert sorted(map(tuple, reports.work_items_csv_export(spark, source).collect())) == expected
    fewer = store(tmp_path / "later", work_items=items.where("guid = 'a'"))
    assert list(map(tuple, reports.work_items_csv_export(spark, fewer).collect())) == expected[:1]


def test_csv_hand_off_of_a_landing(spark, folder):
    titles = lambda rows: {r.src_ord: (r.GUID, r.Title) for r in rows.collect()}
    assert titles(ticket_steps.csv_round_trip_landing(spark, folder)) == titles(read_current_landing(spark, folder))


def test_ticket_date_quarantine(spark, tmp_path):
    dates = [("2024-04-01T04:00:00Z", "2024-04-01T08:30:00Z"), ("soon", "2024-04-01T08:30:00Z"), ("2024-04-02T04:00:00Z", "2024-04-01T08:30:00Z"),
             (None, "N/A"), ("2024-04-01T04:00:00Z", "31.02.2024"), ("?", "?"), ("2024-04-01T04:00:00Z", "2024-04-01T04:00:00Z")]
    source = landing(spark, tmp_path, [B.ticket(f"t{i}", Created=a, closing_date=b) for i, (a, b) in enumerate(dates)])
    got = {(r.GUID, r.reason) for r in quality.ticket_date_quarantine(spark, source).collect()}
    assert got == {("t1", "bad_created"), ("t2", "closes_before_created"), ("t4", "bad_closing"), ("t5", "bad_created"), ("t5", "bad_closing")}


def test_rows_of_failed_runs_are_set_aside_where_they_lie(spark, tmp_path, monkeypatch):
    written = []
    keep = quality.write_quarantine
    monkeypatch.setattr(quality, "write_quarantine", lambda spark, df, name: written.append((df, keep(spark, df, name))))
    states = {1: "success", 2: "failed", 3: "success"}  # run 4 has no record, run 3 no rows
    log = [tuple({"run_id": r, "feed": "tickets", "status": s, "started_at": dt.datetime(2024, 6, r)}.get(f.name) for f in schemas.REFRESH_RUNS.fields)
           for r, s in states.items()]
    tickets = [B.ticket(g) for g in ("a", "a", "b", None, None, "c")]
    rows = B.items(spark, tickets, 1).union(B.items(spark, tickets[:3], 2)).union(B.items(spark, tickets[:1], 4))
    source = store(tmp_path, ticket_items=rows, refresh_runs=B.runs(spark, log))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = {tuple(r) for r in quality.landing_run_check(spark, source).collect()}
        plan = written[0][0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {(1, "success", 6, 2, 2, 1, True), (2, "failed", 3, 1, 0, 1, False), (3, "success", 0, 0, 0, 0, False)}
    assert sorted(r.item_ord for r in written[0][1].collect()) == [2000, 2001, 2002, 4000]
    assert "hashpartitioning" not in plan  # a run can hold most rows, which would then meet in one task


def test_directory_namesakes(spark, tmp_path):
    people = [("Two", "B", "x"), ("Two", "A", "y"), ("Two", "A", "y"), ("Same", "A", "x"), ("Same", "A", "x"), ("Half", None, "x"), ("Half", "A", None)]
    source = store(tmp_path, staff_directory=B.directory(spark, people))
    got = {r.display_name: r for r in quality.directory_namesake_conflicts(spark, source).collect()}
    assert {k: (r.variants, r.directory_rows) for k, r in got.items()} == {"Two": (2, 3), "Half": (2, 2)}
    assert all((k, r.kept_department, r.kept_project_section) in people for k, r in got.items())


def test_change_log_checks(spark, folder):
    dated = {r.src_ord: r.date_text for r in change_log_steps.require_date_text(spark, folder).collect()}

    def readable(text):
        try:
            return text == text.strip() and bool(dt.datetime.strptime(text, "%d.%m.%Y"))
        except ValueError:
            return False

    bad = {r.src_ord: r.date_text for r in change_log_steps.change_log_date_quarantine(spark, folder).collect()}
    assert bad == {k: t for k, t in dated.items() if not readable(t)}
    lost = change_log_steps.change_log_key_collisions(spark, folder).collect()
    keys = {r.src_ord: r.guid for r in change_log_steps.change_log_keys(spark, folder).collect()}
    for r in lost:
        assert r.first_ord < r.src_ord and keys[r.src_ord] == keys[r.first_ord] == r.guid and r.discipline != r.first_discipline
