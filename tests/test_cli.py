import uuid

import pytest

from ordermart import schemas
from ordermart.cli import main
from tests.comparing import collect_tuples
from tests.made_up import event, write_parquet


def test_cli_runs_pipeline_end_to_end(spark, tmp_path, capsys):
    events_path, topic, root = (
        str(tmp_path / name) for name in ("events.parquet", "topic", "lakehouse")
    )
    events = [
        event(),
        event(status="CANCELLED", event_ts="2026-03-05T08:00:00"),
        event(order_id="o2", category="Toys"),
    ]
    write_parquet(events_path, schemas.EVENT, events)

    def run_and_collect(*args: str) -> list[tuple]:
        output_path = str(tmp_path / uuid.uuid4().hex)
        main([*args, "--output", output_path])
        return collect_tuples(spark.read.parquet(output_path))

    main(["publish", topic, events_path])
    assert [row[:2] for row in run_and_collect("validate", topic)] == [
        ("$.category: enum", 1)
    ]
    main(["ingest", root, topic, "--gated", "--batch-size", "1"])
    assert ("bronze", True, 2, None) in run_and_collect("status", root)
    assert [row[:2] for row in run_and_collect("preview", root)] == [
        ("bronze", 1),
        ("bronze", 2),
    ]
    assert ("serving", "fact_orders", 1) in run_and_collect(
        "refresh", root, "--database", f"serving_{uuid.uuid4().hex}"
    )
    assert [
        row[-1] for row in run_and_collect("preview", root, "--layer", "silver")
    ] == ["GOOD"]
    assert ("status_distribution", 1, "CANCELLED", 1.0) in run_and_collect(
        "charts", root
    )
    assert [
        row[1:3]
        for row in run_and_collect("compact", root, str(tmp_path / "compacted"))
    ] == [(1, 1), (1, 1)]

    main(["sql", root, "SELECT concat(order_id, ' is ', status) FROM fact_orders"])
    assert "o1 is CANCELLED" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="read-only"):
        main(["sql", root, "DROP VIEW fact_orders"])


def test_repaired_dead_letters_reach_bronze_on_the_next_ingest(spark, tmp_path):
    events_path, topic, root = (
        str(tmp_path / name) for name in ("events.parquet", "topic", "lakehouse")
    )
    write_parquet(
        events_path,
        schemas.EVENT,
        [event(category=" books"), event(order_id="o2", category="Toys")],
    )
    main(["publish", topic, events_path])
    main(["ingest", root, topic, "--gated"])
    main(["redrive", root, topic])
    main(["ingest", root, topic, "--gated"])
    assert collect_tuples(
        spark.read.parquet(f"{root}/bronze").select("order_id", "category")
    ) == [("o1", "Books")]


@pytest.mark.usefixtures("spark")
def test_jobs_are_listed_and_run_by_name(small_data, capsys):
    main(["jobs"])
    assert (
        "top_category: Name the category with the highest GMV."
        in capsys.readouterr().out
    )
    main(["run", "dedup_audit", small_data])
    assert "duplicates_removed" in capsys.readouterr().out
