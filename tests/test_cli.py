"""The command-line listing of jobs."""

from tillroll.__main__ import available_jobs, main


def test_every_job_is_listed_with_a_description(capsys):
    jobs = available_jobs()
    assert "reports.customer_day_summary" in jobs and "streams.stream_ingest" in jobs
    assert all(summary for summary in jobs.values())
    main(["--list"])
    assert "upkeep.compact" in capsys.readouterr().out
