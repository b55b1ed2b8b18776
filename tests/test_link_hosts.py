"""Lookalike hosts in links against one-by-one rules, and on made-up links."""

from __future__ import annotations

import re

import pytest
from mailsift.operators.link_hosts import link_host, lookalike_link_hosts


def host_by_hand(url: str) -> str:
    url = url.strip()
    if not url.lower().startswith(("http://", "https://")):
        return ""
    host = re.split("[/?#]", url.split("://", 1)[1])[0].rsplit("@", 1)[-1]
    while host and not host[-1].isalnum():
        host = host[:-1]
    return re.sub(":[0-9]+$", "", host).lower()


URLS = {
    " HTTPS://User:pw@Shop.Test:8080/a@b": "shop.test",
    "http://shop.test).": "shop.test",
    "http://shop.test:80,": "shop.test",
    "http://a@b@shop.test?x=http://other.test": "shop.test",
    "http://": "",
    "http://...": "",
    "mailto:a@shop.test": "",
    "see http://shop.test": "",
    "http://café.test#x": "café.test",
}


def test_hosts_of_links(spark):
    rows = spark.createDataFrame([(u,) for u in URLS], "url string").select("url", link_host("url").alias("host")).collect()
    assert {r["url"]: r["host"] for r in rows} == URLS == {u: host_by_hand(u) for u in URLS}


@pytest.fixture
def made_up(spark):
    """Messages made up for this test, with links to names near the dictionary's first long domain."""
    return lambda near: spark.createDataFrame(
        [("a", 1, f"http://{near} http://{near}/2", [(f"HTTP://{near}", "x")], None), ("b", 1, "", [(f" https://u@{near}:1/", "x")], None),
         ("c", 0, f"(http://{near}).", None, None), ("d", 1, f"http://{near}", None, "unreadable")],
        "msg_id string, label int, body string, anchors array<struct<href:string,text:string>>, error string",
    )
