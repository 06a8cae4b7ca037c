"""Landing delays do not depend on the session's time zone."""

from brewvault.plans.landing_reports import LATE_LINE_REPORT_SQL, late_line_report
from tests.compare import assert_same, duck
from tests.conftest import data_root


def test_late_lines_in_another_time_zone(spark):
    root, zone = data_root("sf0.001"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(late_line_report(spark, root), duck(root), LATE_LINE_REPORT_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
