"""Constants and defaults of the work-item feeds.

Every value here is a parameter of some operator; the pipelines read them
from a :class:`FeedSettings` instance so that callers can swap maps,
blocklists, the zone or the working hours without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Text that pandas' CSV reader turns into a missing value by default; a CSV
# hand-off between steps therefore turns these exact strings into NULL.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Marker used where a value is unknown ("no data").
NO_DATA = "Нет данных"
# Fallback category ("other").
OTHER = "Другое"
# Assignee text for tickets that have nobody assigned ("not assigned").
UNASSIGNED = "Не назначен"
# Ticket statuses that mean "awaiting assignment" and "cancelled".
AWAITING_ASSIGNMENT = "Назначение ответственного"
UNASSIGNED_STATUSES: tuple[str, ...] = (AWAITING_ASSIGNMENT, "Отменена")
# Statuses that mean a ticket is finished ("closed", "cancelled").
FINISHED_STATUSES: tuple[str, ...] = ("Закрыта", "Отменена")

# Request type (after the ordinal prefix is removed) -> reporting group.
REQUEST_TYPE_GROUPS: dict[str, str] = {
    "Совместная работа": "Консультирование",
    "Семейства": "Семейства",
    "BIM поддержка": "Консультирование",
    "Проверка ИМ": "Аудит модели",
    "Выгрузка из BIM Tangl": "Tangl",
    "Другое": "Другое",
    "Виды, листы, спецификации": "Консультирование",
    "Аудит модели": "Аудит модели",
    "Обучение": "Обучение",
    "Корректировка модели": "Корректировка модели",
    "Экспорт данных": "Аудит модели",
    "Нет данных": "Другое",
    "Работа с объектами Civil": "Civil",
    "Задачи BIM Tangl": "Tangl",
    "Блоки": "Другое",
    "Проверка файлов": "Аудит модели",
}

# Ticket discipline (raw, untrimmed) -> discipline group.
TICKET_DISCIPLINE_GROUPS: dict[str, str] = {
    "КР/КЖ": "Конструкции",
    "АР/ЭП": "Архитектура",
    "ОВ/ВК/ТХ": "Инженерные системы",
    "Другое": "Другое",
    "Сметы": "Сметы",
    "ГП/ПОС": "Генплан и ПОС",
    "ПТО": "ПТО",
    "Внутренняя BIM": "Внутренняя BIM",
    "КАСК": "ПТО",
    "ЭЛ/СС/АК": "Электросети и связь",
    "ТС/НВК/НСС": "Наружные сети",
    "Распределять по площадям": "Другое",
    "Распределять вручную": "Другое",
}

# Change-log discipline code -> discipline group.
CHANGE_LOG_DISCIPLINE_GROUPS: dict[str, str] = {
    "АР": "Архитектура",
    "ВК": "Инженерные системы",
    "ОВ": "Инженерные системы",
    "КЖ": "Конструкции",
    "ТХ": "Инженерные системы",
    "ЭЛ": "Электросети и связь",
    "КМ": "Конструкции",
}

# Sheet column names of the change log: family, discipline, change
# description and assignee. The date column has a blank header.
SHEET_DATE = "Unnamed: 0"
SHEET_FAMILY = "Семейство"
SHEET_DISCIPLINE = "Раздел"
SHEET_DESCRIPTION = "Описание изменения"
SHEET_ASSIGNEE = "Ответственный"

# Constant columns of every change-log work item.
CHANGE_LOG_CONSTANTS: dict[str, object] = {
    "title": "BIM_Семейства",
    "program": "Revit",
    "work_days_duration": 1.0,
    "priority": "Обычный",
    "author": NO_DATA,
    "type_request": "Семейства",
    "type_request_group": "Семейства",
    "status": "Закрыта",
    "department": "Отдел ТИМ",
    "project_section": "ТИМ",
}
# Discipline of a change-log row when the sheet has no discipline column.
CHANGE_LOG_NO_DISCIPLINE = "Не указано"
CHANGE_LOG_TITLE = CHANGE_LOG_CONSTANTS["title"]

# Ticket source field -> work-item column.
TICKET_RENAMES: dict[str, str] = {
    "Title": "title",
    "GUID": "guid",
    "Created": "created",
    "closing_date": "closing_date",
    "short_description": "short_description",
    "detailed_description": "detailed_description",
    "PO_ESP": "program",
    "discipline": "discipline",
    "Priority": "priority",
    "applicantId": "author",
    "Type_request": "type_request",
    "Status": "status",
    "comment": "comment",
    "responsibleId": "responsible",
}


@dataclass(frozen=True)
class FeedSettings:
    """Parameters of both feeds.

    Blocklists hold lower-case name fragments. ``assignee_prefixes`` drops a
    ticket whose assignee text starts with one of them;
    ``assignee_fragments`` drops a row whose assignee text before the first
    comma contains one of them; ``blocked_keys`` drops tickets by key.
    """

    local_tz: str = "Asia/Yekaterinburg"
    day_start_minute: int = 8 * 60
    day_end_minute: int = 17 * 60
    assignee_prefixes: tuple[str, ...] = ("тестов",)
    assignee_fragments: tuple[str, ...] = ("разработка",)
    change_log_fragments: tuple[str, ...] = ("разработка",)
    blocked_keys: tuple[str, ...] = ()
    sheet_default_date: dt.date = dt.date(2024, 3, 1)
    change_log_cutoff: dt.date = dt.date(2022, 1, 1)
    request_type_groups: dict[str, str] = field(default_factory=lambda: dict(REQUEST_TYPE_GROUPS))
    ticket_discipline_groups: dict[str, str] = field(default_factory=lambda: dict(TICKET_DISCIPLINE_GROUPS))
    change_log_discipline_groups: dict[str, str] = field(
        default_factory=lambda: dict(CHANGE_LOG_DISCIPLINE_GROUPS))

    @property
    def work_day_minutes(self) -> int:
        return self.day_end_minute - self.day_start_minute


DEFAULTS = FeedSettings()
