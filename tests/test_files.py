"""Tests for listing a load's partition directories."""

import threading

from tradegrid.files import matching_paths


def test_matching_paths_makes_fewer_py4j_calls_than_directories(
    spark, tmp_path, monkeypatch
):
    dir_names = sorted(
        [*(f"day={number}" for number in range(300)), "day=a, b", "day=c\nd", "day=é"]
    )
    for name in dir_names:
        (tmp_path / name).mkdir()
    client = spark.sparkContext._gateway._gateway_client
    caller_thread_ids = []
    original_send_command = client.send_command

    def send_command_spy(*args, **kwargs):
        caller_thread_ids.append(threading.get_ident())
        return original_send_command(*args, **kwargs)

    monkeypatch.setattr(client, "send_command", send_command_spy)
    assert matching_paths(spark, f"{tmp_path}/*=*") == [
        f"file:{tmp_path}/{name}" for name in dir_names
    ]
    assert 0 < caller_thread_ids.count(threading.get_ident()) < len(dir_names)


def test_matching_paths_returns_empty_list_when_nothing_matches(spark, tmp_path):
    assert (
        matching_paths(spark, f"{tmp_path}/*=*")
        == matching_paths(spark, f"{tmp_path}/absent")
        == []
    )
