"""A small hand-made landing: two overlapping extracts of an invented brand.

All ids, names and texts below are made up for the tests.  The brand
account is "100".  Extract 2024-01-02 searched [2023-12-31 22:00,
2024-01-02 22:00) and extract 2024-01-03 searched [2024-01-01 22:00,
2024-01-03 22:00), so posts 3, 4 and 5 were landed twice.
"""

import datetime as dt

BRAND = "100"

EXTRACT_1 = [
    '{"data":[{"id":"5","author_id":"202","conversation_id":"90","created_at":"2024-01-02T12:00:00.000Z","in_reply_to_user_id":"100","public_metrics":{"like_count":1,"quote_count":0,"reply_count":0,"retweet_count":0},"text":"@Acme old thread"},{"id":"4","author_id":"202","conversation_id":"1","created_at":"2024-01-02T01:30:00.000Z","in_reply_to_user_id":"201","text":"#acme ação 🚀\\nsecond line"},{"id":"3","author_id":"100","conversation_id":"1","created_at":"2024-01-01T22:00:00.000Z","in_reply_to_user_id":"100","text":"Acme, \\"part two\\""}],"includes":{"users":[{"id":"202","name":"Zoë","username":"zoe","created_at":"2019-03-01T00:00:00.000Z"},{"id":"100","name":"Acme","username":"acme","created_at":"2013-07-01T00:00:00.000Z"}]},"meta":{"next_token":"a2"}}',
    '{"data":[{"id":"2","author_id":"201","conversation_id":"1","created_at":"2024-01-01T11:00:00.000Z","in_reply_to_user_id":"100","text":"@Acme nice"},{"id":"1","author_id":"100","conversation_id":"1","created_at":"2024-01-01T10:00:00.000Z","text":"Acme launch"}],"includes":{"users":[{"id":"201","name":"Sam","username":"sam","created_at":"2018-02-01T00:00:00.000Z"},{"id":"100","name":"Acme","username":"acme","created_at":"2013-07-01T00:00:00.000Z"}]},"meta":{}}',
]
EXTRACT_2 = [
    '{"data":[{"id":"8","author_id":"201","created_at":"2024-01-03T09:00:00.000Z","text":"acme, no thread"},{"id":"7","conversation_id":"1","created_at":"2024-01-03T08:00:00.000Z","in_reply_to_user_id":"100","text":"@Acme no author"},{"id":"6","author_id":"201","conversation_id":"6","created_at":"2024-01-02T22:00:00.000Z","text":"ACME on the boundary"}],"includes":{"users":[{"id":"201","name":"Sam R","username":"sam","created_at":"2018-02-01T00:00:00.000Z"}]},"meta":{"next_token":"b2"}}',
    '{"data":[{"id":"5","author_id":"202","conversation_id":"90","created_at":"2024-01-02T12:00:00.000Z","in_reply_to_user_id":"100","public_metrics":{"like_count":9,"quote_count":0,"reply_count":1,"retweet_count":2},"text":"@Acme old thread"},{"id":"4","author_id":"202","conversation_id":"1","created_at":"2024-01-02T01:30:00.000Z","in_reply_to_user_id":"201","text":"#acme ação 🚀\\nsecond line"},{"id":"3","author_id":"100","conversation_id":"1","created_at":"2024-01-01T22:00:00.000Z","in_reply_to_user_id":"100","text":"Acme, \\"part two\\""}],"includes":{"users":[{"id":"202","name":"Zoë","username":"zoe","created_at":"2019-03-01T00:00:00.000Z"},{"id":"100","name":"Acme","username":"acme","created_at":"2013-07-01T00:00:00.000Z"}]},"meta":{}}',
]

D1 = dt.date(2024, 1, 2)
D2 = dt.date(2024, 1, 3)

EXPECTED_GOLD = {
    dt.date(2024, 1, 1): (3, 1, 3, 5, "Mon"),
    dt.date(2024, 1, 2): (3, 3, 6, 2, "Tue"),
    dt.date(2024, 1, 3): (2, 1, 0, 1, "Wed"),
}


def landed_rows(extracts=((D1, EXTRACT_1), (D2, EXTRACT_2))):
    """Rows of a landed-lines table: (extract_date, file_name, line_no, cursor, line)."""
    rows = []
    for day, lines in extracts:
        cursor = None
        for i, line in enumerate(lines, start=1):
            rows.append((day, f"acme_{day:%Y%m%d}_0000.json", i, cursor, line))
            cursor = "a2" if day == D1 else "b2"
    return rows


def lines_df(spark, rows=None):
    schema = "extract_date date, file_name string, line_no int, cursor string, line string"
    return spark.createDataFrame(rows if rows is not None else landed_rows(), schema)
