"""Revisits get the content of the latest earlier response, if its validators agree."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfscan.llm.warc import canonical_url, resolve_revisits

SCHEMA = ("record_id string, warc_type string, target_uri string, warc_date timestamp, http_status int, "
          "http_headers array<struct<name:string,value:string>>, payload string, url string")


def record(name, kind, uri, hour, headers=(), payload=None, status=None):
    when = None if hour is None else dt.datetime(2024, 1, 1, hour)
    status = status or {"response": 200, "revisit": 304}[kind]
    return name, kind, uri, when, status, headers and list(headers), payload, "clash"


def resolved(spark, rows):
    df = resolve_revisits(spark.createDataFrame(rows, SCHEMA))
    return {r["record_id"]: r for r in df.collect()}


def test_latest_earlier_response_is_used(spark):
    page = "http://a.example/x"
    found = resolved(spark, [
        record("r1", "response", page, 1, [("ETag", '"1"')], "old"),
        record("r2", "response", page, 3, [("ETag", '"2"'), ("Age", "1"), ("Content-Length", "3")], "new"),
        record("error", "response", page, 4, [("ETag", '"2"')], "oops", 500),
        record("r3", "response", page, 9, [("ETag", '"2"')], "later"),
        record("v0", "revisit", page, 1, [("ETag", '"1"')]),
        record("v1", "revisit", page, 2, [("ETag", 'W/"1"')]),
        record("v2", "revisit", "HTTP://A.example:80/x#top", 5,
               [("etag", '"2"'), ("age", "7"), ("Content-Length", "0"), ("Connection", "X-Hop"), ("X-Hop", "1")]),
        record("v3", "revisit", page, 6, [("ETag", '"1"')])])
    assert {k: (r["resolution"], r["refers_to"], r["payload"]) for k, r in found.items()} == {
        "v0": ("no earlier response", None, None), "v1": ("resolved", "r1", "old"),
        "v2": ("resolved", "r2", "new"), "v3": ("validators differ", "r2", None)}
    assert [tuple(h) for h in found["v2"]["http_headers"]] == [("Content-Length", "3"), ("etag", '"2"'), ("age", "7")]


def test_times_and_missing_validators(spark):
    changed = ("Last-Modified", "Mon, 01 Jan 2024 00:00:00 GMT")
    found = resolved(spark, [
        record("r1", "response", "http://a.example/1", 1, [changed], "one"),
        record("r2", "response", "http://a.example/2", 1, None, "two"),
        record("v1", "revisit", "http://a.example/1", 2, [changed, ("ETag", "x")]),
        record("v2", "revisit", "http://a.example/2", 2, None),
        record("v3", "revisit", "http://a.example/2", 3, [changed]),
        record("v4", "revisit", None, 3), record("v5", "revisit", "http://a.example/2", None)])
    assert {k: r["resolution"] for k, r in found.items()} == {
        "v1": "resolved", "v2": "resolved", "v3": "validators differ",
        "v4": "no earlier response", "v5": "no earlier response"}
    assert resolved(spark, []) == {}


@pytest.mark.parametrize("url, expected", [
    ("HTTPS://User@WWW.Example.com:443/A/b?z=1&a=2#frag", "https://www.example.com/A/b?a=2&z=1"),
    ("http://example.com", "http://example.com/"), ("http://example.com:8080/?", "http://example.com:8080/"),
    ("http://[::1]:80/x", "http://[::1]/x"), ("not a url", "not a url"), ("", ""), (None, None)])
def test_canonical_url(spark, url, expected):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(canonical_url(F.col("u"))).first()[0] == expected
