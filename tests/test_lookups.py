"""Calls to an external service: rate over the whole job, calls given up, and what becomes of answers."""

import json
import time

import pytest

from tvpulse.operators import enrich as E


def names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def test_no_span_holds_more_starts_than_allowed(spark):
    calls, seconds = 6, 0.5
    found = E.call_service(names(spark, [f"n{i}" for i in range(25)]), lambda name: (name.upper(),), "value string",
                           tasks=3, calls=calls, seconds=seconds, timeout=1).collect()
    assert sorted((r.name, r.outcome, r.value) for r in found) == sorted((f"n{i}", "answered", f"N{i}") for i in range(25))
    starts = sorted(r.started_at.timestamp() for r in found)
    assert all(later - first > seconds for first, later in zip(starts, starts[calls:]))


def test_silent_calls_are_given_up_and_do_not_hold_others_back(spark):
    def service(name):
        if name.startswith("silent"):
            time.sleep(8)
        if name == "broken":
            raise RuntimeError("made-up failure for the test")
        return None if name == "unknown" else (200,)

    # The slots of one task: without its own thread, each silent call would delay the rest by a second.
    asked = names(spark, ["silent1", "silent2", "silent3", "broken", "unknown", "a"])
    start = time.monotonic()
    found = {r.name: (r.outcome, r.status) for r in E.call_service(asked, service, "status int", tasks=1, calls=10, timeout=1).collect()}
    assert time.monotonic() - start < 6
    assert found == {**{f"silent{i}": ("timeout", None) for i in (1, 2, 3)}, "broken": ("failed", None),
                     "unknown": ("answered", None), "a": ("answered", 200)}


def test_images_found_missing_and_timed_out(spark):
    def search(name):
        if name == "slow":
            time.sleep(5)
        return {"a": (200, json.dumps({"results": [{"profile_path": "/a.jpg"}, {"profile_path": "/b.jpg"}]})),
                "b": (200, '{"results": []}'), "c": (500, "error")}.get(name)

    found = {r.name: (r.outcome, r.image_url) for r in E.look_up_images(names(spark, ["a", "a", "b", "c", "d", "slow"]), search,
                                                                      "p", timeout=0.5).collect()}
    assert found == {"a": ("found", "p/a.jpg"), "slow": ("timeout", None), **{n: ("none", None) for n in "bcd"}}


@pytest.mark.parametrize("body, url", [
    ('{"results": [{"profile_path": "/x"}]}', "p/x"), (' {"results": [{"profile_path": "/x"}]}\n', "p/x"),
    ('{"results": [{"profile_path": "/x"}]} trailing', None), ('{"results": [{"profile_path": "/x"}]},{}', None),
    ('{"results": [{"profile_path": "/x"}]}],[{}', None), ('[{"results": [{"profile_path": "/x"}]}]', None),
    ('{"results": [{"profile_path": 7}]}', None), ('{"results": [{}, {"profile_path": "/x"}]}', None), ("", None), (None, None)])
def test_only_a_body_that_is_one_object_gives_an_image(spark, body, url):
    df = spark.createDataFrame([(200, body)], "status int, body string")
    assert df.select(E.first_image_url(df.status, df.body, "p")).first()[0] == url
