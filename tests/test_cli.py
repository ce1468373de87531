from __future__ import annotations

import pytest

from hoopframe.cli import main
from hoopframe.jobs.loading import publish_tables
from hoopframe.sources.catalog import Namespace
from hoopframe.sources.tables import read_output, read_tables
from tests.support import QUERIES, REFERENCE_SQL, assert_matches_sql


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions == {name: query.__doc__ for name, query in QUERIES.items()}


def test_run_writes_query_result_and_output_tables(spark, odd_folder, tmp_path):
    main(
        ["run", "stat_row_validation", "--data", odd_folder, "--output", str(tmp_path)]
    )
    result_df = read_output(spark, tmp_path, "stat_row_validation_result")
    assert_matches_sql(result_df, REFERENCE_SQL["stat_row_validation"], odd_folder)
    assert any(tmp_path.glob("validated_stats/verdict=clean"))


def test_player_profile_reports_unknown_player(spark, odd_folder, capsys):
    main(["player", "profile", "Nobody", "--data", odd_folder])
    assert "No profile found for Nobody." in capsys.readouterr().out


def test_invalid_template_call_reports_required_arguments(spark, odd_folder, capsys):
    with pytest.raises(SystemExit):
        main(["template", "position_leaders", "--season", "2015", "--data", odd_folder])
    assert "takes position, season, sort_by, row_limit" in capsys.readouterr().err


def test_commands_accept_catalog_tables_as_input(spark, odd_folder, tmp_path, capsys):
    names = ("season_stats", "player_bios")
    publish_tables(
        dict(zip(names, read_tables(spark, odd_folder, *names))),
        Namespace(spark, "league", str(tmp_path)),
    )
    for name in ("career_stats", "stream_top_scorers"):
        main(
            [
                "run",
                name,
                "--namespace",
                "league",
                "--output",
                str(tmp_path),
                "--show",
                "0",
            ]
        )
        assert_matches_sql(
            read_output(spark, tmp_path, f"{name}_result"),
            REFERENCE_SQL[name],
            odd_folder,
        )
    main(["player", "similar", "Twin 13", "--limit", "7", "--namespace", "league"])
    assert capsys.readouterr().out.count("Twin 13") == 7
    main(
        [
            "call",
            "similar_players",
            "--player",
            "Twin 13",
            "--row-limit",
            "2",
            "--namespace",
            "league",
        ]
    )
    assert capsys.readouterr().out.count('"target":"Twin 13"') == 2


def test_call_rejects_unsupported_argument(spark, odd_folder, capsys):
    with pytest.raises(SystemExit):
        main(["call", "career_stats", "--row-limit", "2", "--data", odd_folder])
    assert "career_stats takes player" in capsys.readouterr().err
