"""Tables of upload sessions: merging, names, written lines, and agreement with their figures."""

import csv
import glob

from pyspark.sql import functions as F
from tablewright.plans import uploads


def test_figures_agree(spark, small_dir):
    rows = uploads.clean_upload_sessions_tables(spark, small_dir).where("kind = 'row'")
    missing = F.size(F.filter("cells", lambda c: c.isNull()))
    tables = {r[0]: tuple(r)[1:] for r in rows.groupBy("session_id").agg(F.count("*"), F.sum(missing), F.max(F.size("cells")), F.min(F.size("cells"))).collect()}
    figures = uploads.clean_upload_sessions(spark, small_dir).where("rows > 0").collect()
    assert tables == {r["session_id"]: (r["rows"], r["missing_cells"], r["columns"], r["columns"]) for r in figures}
