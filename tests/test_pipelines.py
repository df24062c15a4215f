import datetime as dt

import pytest

from workflux.plans.changelog import change_log_stages, change_log_work_items
from workflux.plans.tickets import TicketInputs, ticket_work_items
from workflux.schemas import CHANGE_LOG_COLUMNS, WORK_ITEM_COLUMNS
from workflux.settings import FeedSettings

import builders as B

# Blocklists of the invented fixture people.
SETTINGS = FeedSettings(assignee_prefixes=("тестов",), assignee_fragments=("разрабов",),
                        change_log_fragments=("разрабов",), blocked_keys=("g-del",))


@pytest.fixture(scope="module")
def ticket_batch(spark):
    tickets = [
        B.ticket("g1"),
        B.ticket("g1", Title="№ 102 от 01.04.2024"),
        B.ticket("g2", applicantId=99, closing_date=None, responsibleId=None, Type_request=None, discipline=None,
                 detailed_description=None),
        B.ticket("g3", responsibleId={"results": [3, 1]}),
        B.ticket("g3", responsibleId={"results": [1, 3]}),
        B.ticket("g4", responsibleId={"results": [1, 4]}),
        B.ticket("g5", applicantId=5, Status="Отменена"),
        B.ticket("g6", responsibleId={"results": [4]}, Status="Отменена"),
        B.ticket("g-del"),
    ]
    inputs = TicketInputs(
        items=B.items(spark, tickets),
        runs=B.runs(spark, [(1, "tickets", dt.datetime(2024, 6, 1), dt.datetime(2024, 6, 1), "success", None)]),
        users=B.users(spark, [(1, "Иванов Иван"), (2, "Петрова Анна"), (3, "Тестов Тест"), (4, "Разрабов Олег"),
                              (5, "Старое Имя"), (5, "Сидоров Пётр")]),
        directory=B.directory(spark, [("Иванов Иван", "Отдел А", "АР"), ("Иванов Иван", "Отдел Б", "КР"),
                                      ("Петрова Анна", "Отдел В", None)]),
        overrides=B.overrides(spark))
    df = ticket_work_items(spark, inputs, SETTINGS)
    return df, {r["guid"]: r.asDict() for r in df.collect()}


def test_ticket_schema(ticket_batch):
    df, _ = ticket_batch
    assert df.columns == list(WORK_ITEM_COLUMNS)


def test_the_jvm_compiles_the_code_of_both_feeds(spark, ticket_batch):
    """The JVM only interprets a method of over 8000 bytes, which makes the rows of a whole stage slow."""
    header = ["", "Семейство", "Раздел", "Описание изменения", "Ответственный"]
    changes = change_log_work_items(B.grid(spark, header, [["05.06.2024", "door", "АР", "wider", "Ann Lee"]]))
    codes = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$")
    for batch in (ticket_batch[0], changes):
        batch.collect()
        stages = codes.codegenStringSeq(batch._jdf.queryExecution().executedPlan())
        assert 0 < max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000


def test_landed_null_tokens_are_gone(ticket_batch):
    assert ticket_batch[1]["g1"]["comment"] is None


def test_ticket_survivors(ticket_batch):
    _, rows = ticket_batch
    assert sorted(rows) == ["g1", "g2", "g3", "g5"]


def test_ticket_base_row(ticket_batch):
    r = ticket_batch[1]["g1"]
    assert r["title"] == "101"
    assert r["created"] == dt.datetime(2024, 4, 1, 4) and r["closing_date"] == dt.datetime(2024, 4, 1, 8, 30)
    assert r["work_days_duration"] == 0.5
    assert (r["author"], r["department"], r["project_section"]) == ("Иванов Иван", "Отдел А", "АР")
    assert r["responsible"] == "Петрова Анна; Иванов Иван"
    assert (r["type_request"], r["type_request_group"]) == ("Проверка ИМ", "Аудит модели")
    assert (r["discipline"], r["discipline_group"]) == ("КР/КЖ", "Конструкции")
    assert r["detailed_description"] == "a b"
    assert r["comment"] is None
    assert (r["status"], r["priority"], r["program"], r["short_description"]) == ("Закрыта", "Обычный", "Revit",
                                                                                   "кратко")


def test_ticket_unknown_applicant(ticket_batch):
    r = ticket_batch[1]["g2"]
    assert r["author"] == "Нет данных"
    assert r["type_request_group"] == "Другое" and r["discipline_group"] == "Другое"
    for c in ("work_days_duration", "responsible", "detailed_description", "department", "project_section"):
        assert r[c] is None, c


def test_ticket_first_survivor_and_unassigned(ticket_batch):
    rows = ticket_batch[1]
    assert rows["g3"]["responsible"] == "Иванов Иван; Тестов Тест"
    assert rows["g5"]["author"] == "Сидоров Пётр" and rows["g5"]["responsible"] == "Не назначен"
    assert rows["g5"]["department"] is None


HEADER = ["", "Семейство", "Раздел", "Описание изменения", "Ответственный", ""]
SHEET = [
    ["05.03.2024", "Дверь", "АР", "Новый тип", "Иванов", ""],
    ["05.03.2024", "Дверь", "АР", "Новый тип", "Иванов", ""],
    ["05.03.2024", "Дверь", "КЖ", "Новый тип", "Иванов", ""],
    ["05.03.2024", "Дверь", "", "", "Иванов", ""],
    ["5.3.2024", "Дверь", "АР", "Новый тип", "Иванов", ""],
    ["", "Окно", "АР", "Правка", "Иванов", ""],
    ["31.02.2024", "Окно", "ОВ", "Правка", "Иванов", ""],
    ["31.12.2021", "Окно", "ЭЛ", "Правка", "Иванов", ""],
    ["01.01.2022", "Окно", "ЭЛ", "Правка", "Иванов", ""],
    ["06.03.2024", "Балка", "КМ", "Правка", "Разрабов, Иванов", ""],
    ["06.03.2024", "Балка", "КМ", "Правка", "Иванов, Разрабов", ""],
]


def test_change_log_golden(spark):
    df = change_log_work_items(B.grid(spark, HEADER, SHEET), SETTINGS, keep_order=True)
    assert df.drop("src_ord").columns == list(CHANGE_LOG_COLUMNS)
    rows = {r["src_ord"]: r.asDict() for r in df.collect()}
    assert sorted(rows) == [1, 4, 5, 7, 9, 11]
    assert rows[1]["guid"] == "15617e8d-d5a1-540a-9a96-2f7eae1db6c6"
    assert rows[1]["discipline_group"] == "Архитектура"
    assert rows[4]["guid"] == "df05ec0a-8fe2-5eac-a23a-c375b9d46ecc"
    assert rows[4]["discipline"] is None and rows[4]["comment"] is None and rows[4]["discipline_group"] == "Другое"
    assert rows[5]["guid"] == "df471930-f82c-5a80-94f6-965c46ca4da6"
    assert rows[7]["created"] == dt.datetime(2024, 3, 1) and rows[7]["discipline_group"] == "Инженерные системы"
    assert rows[9]["discipline_group"] == "Электросети и связь"
    assert rows[11]["discipline_group"] == "Конструкции"
    r = rows[1]
    assert (r["title"], r["program"], r["work_days_duration"], r["priority"], r["author"], r["type_request"],
            r["type_request_group"], r["status"], r["department"], r["project_section"]) == (
        "BIM_Семейства", "Revit", 1.0, "Обычный", "Нет данных", "Семейства", "Семейства", "Закрыта", "Отдел ТИМ",
        "ТИМ")
    assert r["created"] == r["closing_date"] == dt.datetime(2024, 3, 5)


def test_change_log_counts(spark):
    counts = {r["stage"]: r["rows"] for r in change_log_stages(B.grid(spark, HEADER, SHEET), SETTINGS).counts()
              .collect()}
    assert counts == {"extracted": 11, "distinct": 9, "before_key_dedupe": 7, "produced": 6}


def test_change_log_pruned_columns_change_the_key(spark):
    rows = change_log_work_items(B.grid(spark, HEADER, [SHEET[3]]), SETTINGS).collect()
    assert [r["guid"] for r in rows] == ["4963d140-3dfd-5f4a-bfe9-87cc6a96ea75"]
    assert rows[0]["discipline"] == "Не указано"


def test_change_log_header_only(spark):
    df = change_log_work_items(B.grid(spark, HEADER, []), SETTINGS)
    assert df.columns == list(CHANGE_LOG_COLUMNS) and df.count() == 0
