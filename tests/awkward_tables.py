"""A copy of the raw tables with hot keys, nulls, duplicates and extreme values injected.

All added rows and deliberately malformed file lines are synthetic test data.
"""

from pathlib import Path

import duckdb

# Rows are sampled by hashing their key, so exact duplicates remain identical.
_EDGE_CASE_SQL = """
UPDATE visits SET visit_id = -7 WHERE hash(record_id + 1) % 3 = 0;
UPDATE visits SET member_id = (SELECT min(member_id) FROM members)
WHERE hash(record_id + 2) % 3 = 0;
UPDATE visits SET site_id = NULL WHERE load_no = 1 AND hash(record_id + 3) % 3 = 0;
UPDATE visits SET visited_at = NULL, amount = NULL, tags = NULL WHERE hash(record_id + 4) % 9 = 0;
UPDATE visits SET visited_at = '0001-01-01', amount = 9999999999.99 WHERE hash(record_id) % 97 = 0;
UPDATE visits SET channel = '__HIVE_DEFAULT_PARTITION__' WHERE hash(record_id) % 89 = 0;
UPDATE visits SET load_no = [-3, 2, 2, 10, 4][load_no];
INSERT INTO visits
SELECT visits.* FROM (FROM visits ORDER BY record_id DESC LIMIT 1) visits, range(300);

UPDATE members SET email = 'filled@example.test' WHERE email IS NULL;
UPDATE members SET term_length = 2147483647 WHERE hash(member_id) % 7 = 0;
UPDATE members SET joined_at = '2024-03-10 02:30:00' WHERE hash(member_id + 1) % 7 = 0;
UPDATE sites SET site_name = e'two\\nlines, "quoted"' WHERE hash(site_id) % 7 = 0;
INSERT INTO member_mirror (member_id) SELECT NULL FROM range(60);

UPDATE member_extracts SET email = ' SHARED@example.test'
WHERE hash(member_id, extracted_at) % 3 = 0;
UPDATE member_extracts SET updated_at = '2024-02-26 02:00:00' WHERE hash(member_id) % 3 = 0;
INSERT INTO member_extracts
SELECT extracts.* FROM (FROM member_extracts ORDER BY ALL LIMIT 1) extracts, range(200);

UPDATE town_visits SET county = '', city = '' WHERE hash(city) % 3 = 0;
UPDATE tariff_history SET tariff_id = 0 WHERE hash(scd_id) % 3 = 0;
INSERT INTO tariff_history FROM tariff_history WHERE tariff_id = 0;
UPDATE lineitem SET l_orderkey = -1, l_extendedprice = NULL WHERE hash(l_orderkey) % 3 = 0;
UPDATE orders SET o_custkey = NULL WHERE hash(o_orderkey + 1) % 3 = 0;
INSERT INTO documents (doc_id, lang, text) VALUES (-1, '', e' "a"\\r\\n\\\\\\r'), (-2, NULL, NULL);

INSERT INTO landed_lines
SELECT path, 10 * generate_subscripts(lines, 1), unnest(lines) FROM (VALUES
    ('payments/2024-03-01/a b+c%é/odd.csv',
     ['1,S001,,,first line', '  ', '1,S001,,,first line',
      ',,,,', '+1,,,,', '2,,,1.5,', '3,,,,a"b']),
    ('payments/2024-03-01/deep/er/odd.csv.gz', ['header', '1,S002,2024-03-10 02:30:00,1.00,""']),
    ('vouchers/twice.csv', ['code,code,worth', 'a,b,1', 'a,b,-1', '"q",b,']),
    ('vouchers/nested/ignored.csv', ['code', 'x']),
    ('legacy/odd.txt',
     ['''NULL''|||''NULL''', '1||10/03/2024 02:30:00|', '2||01/01/2024 24:00:00|']),
    ('reviews/odd.json', ['{}', '{"stars": 4.0}', '{"stars": 1} x', '{"tags": [1]}', '[]'])
) AS files(path, lines);
"""


def write_edge_case_tables(data_dir: str, output_dir: Path) -> str:
    """Write the tables with edge cases injected to ``output_dir`` and return its path."""
    source_paths = list(Path(data_dir).glob("*.parquet"))
    with duckdb.connect() as connection:
        for path in source_paths:
            connection.execute(f"CREATE TABLE {path.stem} AS FROM '{path}'")
        for statement in _EDGE_CASE_SQL.split(";\n")[:-1]:
            connection.execute(statement)
        for path in source_paths:
            connection.execute(f"COPY {path.stem} TO '{output_dir / path.name}'")
    return str(output_dir)
