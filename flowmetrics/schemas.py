"""Schemas of the registry, the stored tables, the metric store and the raw
search pages.  Every read uses one of these; nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

SERVERS = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("customer", T.StringType()),
    T.StructField("server_status", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("token_env", T.StringType()),
])

PROJECTS = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("project", T.StringType()),
])

ISSUES = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("project", T.StringType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("assignee", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

CHANGES = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("project", T.StringType()),
    T.StructField("change_id", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("issue_key", T.StringType()),
    T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("field", T.StringType()),
    T.StructField("from_id", T.StringType()),
    T.StructField("from_text", T.StringType()),
    T.StructField("to_id", T.StringType()),
    T.StructField("to_text", T.StringType()),
])

METRICS = T.StructType([
    T.StructField("customer", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("submetric", T.StringType()),
    T.StructField("key1", T.StringType()),
    T.StructField("key2", T.StringType()),
    T.StructField("value1", T.StringType()),
    T.StructField("value2", T.StringType()),
    T.StructField("computed_at", T.TimestampNTZType()),
])

_NAME = T.StructType([T.StructField("name", T.StringType())])
_PERSON = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("displayName", T.StringType()),
])

ISSUE_FIELDS = T.StructType([
    T.StructField("project", T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("name", T.StringType()),
    ])),
    T.StructField("issuetype", _NAME),
    T.StructField("summary", T.StringType()),
    T.StructField("status", _NAME),
    T.StructField("priority", _NAME),
    T.StructField("assignee", _PERSON),
    T.StructField("creator", _PERSON),
    T.StructField("reporter", _PERSON),
    T.StructField("duedate", T.StringType()),
    T.StructField("resolution", _NAME),
    T.StructField("resolutiondate", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("updated", T.StringType()),
])

CHANGE_ITEM = T.StructType([
    T.StructField("field", T.StringType()),
    T.StructField("from", T.StringType()),
    T.StructField("fromString", T.StringType()),
    T.StructField("to", T.StringType()),
    T.StructField("toString", T.StringType()),
])

HISTORY = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author", _PERSON),
    T.StructField("created", T.StringType()),
    T.StructField("items", T.ArrayType(CHANGE_ITEM)),
])

ISSUE = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("fields", ISSUE_FIELDS),
    T.StructField("changelog", T.StructType([
        T.StructField("histories", T.ArrayType(HISTORY)),
    ])),
])

# One landed search page, tagged with the configured server and project.
PAGES = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("project", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("startAt", T.IntegerType()),
    T.StructField("maxResults", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("issues", T.ArrayType(ISSUE)),
])



def _replace_field(struct: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f.name, dtype if f.name == name else f.dataType)
                         for f in struct.fields])


# Pages as read by jobs that use only part of each issue: Parquet then skips
# the rest, above all the changelogs, which make up most of a page.
PAGES_WITHOUT_CHANGES = _replace_field(PAGES, "issues", T.ArrayType(
    T.StructType([f for f in ISSUE.fields if f.name != "changelog"])))
PAGES_OF_CHANGES = _replace_field(PAGES, "issues", T.ArrayType(
    T.StructType([f for f in ISSUE.fields if f.name != "fields"])))

# The page envelope as the tracker's search call returns it (JSON body).
SEARCH_RESPONSE = T.StructType([
    T.StructField("startAt", T.IntegerType()),
    T.StructField("maxResults", T.IntegerType()),
    T.StructField("total", T.IntegerType()),
    T.StructField("issues", T.ArrayType(ISSUE)),
])

# Captured tracker replies, one per search call tried.
REPLIES = T.StructType([
    T.StructField("server_id", T.LongType()),
    T.StructField("project", T.StringType()),
    T.StructField("startAt", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("responded_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Column width limits of the stored tables (characters); every listed
# column of the issue and change tables is also NOT NULL.
ISSUE_WIDTHS = {"project": 50, "issue_key": 50, "status": 50, "assignee": 50, "summary": 500}
CHANGE_WIDTHS = {
    "project": 50, "author": 50, "issue_key": 50, "field": 50,
    "from_id": 500, "from_text": 500, "to_id": 500, "to_text": 500,
}
METRIC_WIDTHS = {
    "customer": 50, "metric": 50, "submetric": 50, "key1": 50,
    "key2": 50, "value1": 50, "value2": 50,
}
METRIC_NOT_NULL = ["metric", "key1", "value1", "computed_at"]

# Stored table name -> schema, as laid out under a data root.
TABLES = {
    "tracker_servers": SERVERS,
    "tracker_projects": PROJECTS,
    "issue_rows": ISSUES,
    "change_rows": CHANGES,
    "issue_pages": PAGES,
    "tracker_responses": REPLIES,
    "metric_store": METRICS,
}
