"""Write feed tables as delivered CSV files for loader tests."""

from kiln import specs
from kiln.sources.tables import read_table

CSV_WRITE = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\r\n",
}


def write_csv(df, path, upper_header=False):
    if upper_header:
        df = df.toDF(*[c.upper() for c in df.columns])
    df.write.options(**CSV_WRITE).csv(path)


def write_feeds(spark, root, out, tables=None):
    """The six feeds of ``root`` as CSV folders under ``out``; feed name -> path."""
    tables = tables or {}
    paths = {}
    for name in specs.FEED_NAMES:
        df = tables.get(name, read_table(spark, root, name))
        paths[name] = f"{out}/{name}.csv"
        write_csv(df, paths[name], upper_header=name.startswith("erp"))
    return paths
