"""Declared schemas of the feeds' inputs and of the work-item table."""

from __future__ import annotations

from pyspark.sql import types as T

# Assignee ids as the ticket list returns them: {"results": [id, ...]}.
ID_LIST = T.StructType([T.StructField("results", T.ArrayType(T.LongType()))])

# The 14 ticket fields requested from the list, in request order.
TICKET_FIELDS = T.StructType([
    T.StructField("PO_ESP", T.StringType()),
    T.StructField("discipline", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("Title", T.StringType()),
    T.StructField("GUID", T.StringType()),
    T.StructField("Priority", T.StringType()),
    T.StructField("Created", T.StringType()),
    T.StructField("responsibleId", ID_LIST),
    T.StructField("closing_date", T.StringType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("Type_request", T.StringType()),
    T.StructField("Status", T.StringType()),
    T.StructField("applicantId", T.LongType()),
    T.StructField("detailed_description", T.StringType()),
])
TICKET_FIELD_NAMES: tuple[str, ...] = tuple(f.name for f in TICKET_FIELDS.fields)

# Landed ticket pages, flattened: one row per item per landing run.
TICKET_ITEMS = T.StructType([
    T.StructField("item_ord", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("page_no", T.LongType()),
    T.StructField("page_pos", T.IntegerType()),
    *TICKET_FIELDS.fields,
])

# Every edit of a ticket: one row per version.
TICKET_VERSIONS = T.StructType([
    T.StructField("version_ord", T.LongType()),
    T.StructField("GUID", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("Status", T.StringType()),
    T.StructField("responsibleId", ID_LIST),
])

# Working days in which tickets of a priority should be closed.
PRIORITY_TARGETS = T.StructType([
    T.StructField("priority", T.StringType()),
    T.StructField("target_days", T.DoubleType()),
])

SITE_USERS = T.StructType([
    T.StructField("Id", T.LongType()),
    T.StructField("Title", T.StringType()),
    T.StructField("Email", T.StringType()),
    T.StructField("LoginName", T.StringType()),
])
SITE_USER_FIELDS: tuple[str, ...] = ("Id", "Title", "Email", "LoginName")

STAFF_DIRECTORY = T.StructType([
    T.StructField("display_name", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("project_section", T.StringType()),
    T.StructField("login", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("updated_at", T.TimestampType()),
])

SHEET_GRID = T.StructType([
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

CALENDAR_OVERRIDES = T.StructType([
    T.StructField("d", T.DateType()),
    T.StructField("is_working", T.BooleanType()),
])

REFRESH_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])

# The keyed work-item table; ``guid`` is the key.
WORK_ITEMS = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("guid", T.StringType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("closing_date", T.TimestampType()),
    T.StructField("work_days_duration", T.DoubleType()),
    T.StructField("short_description", T.StringType()),
    T.StructField("detailed_description", T.StringType()),
    T.StructField("program", T.StringType()),
    T.StructField("discipline", T.StringType()),
    T.StructField("discipline_group", T.StringType()),
    T.StructField("priority", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("type_request", T.StringType()),
    T.StructField("type_request_group", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("responsible", T.StringType()),
    T.StructField("department", T.StringType()),
    T.StructField("project_section", T.StringType()),
])
WORK_ITEM_COLUMNS: tuple[str, ...] = tuple(f.name for f in WORK_ITEMS.fields)
# The table as stored: key first.
TARGET_COLUMNS: tuple[str, ...] = ("guid",) + tuple(c for c in WORK_ITEM_COLUMNS if c != "guid")
# Change-log work items carry every column but the detailed description.
CHANGE_LOG_COLUMNS: tuple[str, ...] = tuple(c for c in WORK_ITEM_COLUMNS if c != "detailed_description")
CHANGE_LOG_ITEMS = T.StructType([f for f in WORK_ITEMS.fields if f.name != "detailed_description"])

