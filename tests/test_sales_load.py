from comarca.plans import sales_load
from comarca.sources.tables import read_table


def test_summary_counts_add_up(spark, sf_small):
    s = sales_load.sales_load_summary(spark, sf_small)
    bad = s.where("new + updated + preserved + identical <> groups").count()
    assert bad == 0
    lines = read_table(spark, sf_small, "invoice_lines").count()
    assert s.agg({"rows_read": "sum"}).first()[0] == lines
    # every kept key appears exactly once in the final table
    staged = sales_load.sales_file_load(spark, sf_small)
    assert staged.count() == s.agg({"new": "sum"}).first()[0]
