"""Golden source rows for end-to-end tests.

All rows are made up for the tests. They cover both range bounds and the
days just outside them, a bad and an empty date, an extra column, quoted
commas and quotes, non-ASCII text, a diverted flight, an exact duplicate,
a NULL flag and a day whose flags are all NULL.
"""

GOLDEN_CSV = """FL_DATE,AIRLINE,EXTRA,AIRLINE_CODE,FL_NUMBER,ORIGIN,ORIGIN_CITY,DEST,DEST_CITY,CRS_DEP_TIME,CRS_ARR_TIME,DISTANCE,CANCELLED,CANCELLATION_CODE,DIVERTED
2020-03-31,Alpha Air,x,AL,100,AAA,"Aston, AA",BBB,"Brill, BB",600,815,500.0,0.0,,0.0
2020-04-01,Alpha Air,x,AL,101,AAA,"Aston, AA",BBB,"Brill, BB",5,220,500.0,0.0,,0.0
2020-04-01,Alpha Air,x,AL,102,BBB,"Brill, BB",CCC,"San José, CC",930,1145,720.0,1.0,D,0.0
2020-04-01,"Beta ""B"", Inc.",x,BE,200,CCC,"San José, CC",AAA,"Aston, AA",2350,130,910.0,0.0,,1.0
2020-04-02,Alpha Air,x,AL,103,AAA,"Aston, AA",BBB,"Brill, BB",700,915,500.0,1.0,A,0.0
2020-04-02,Alpha Air,x,AL,103,AAA,"Aston, AA",BBB,"Brill, BB",700,915,500.0,1.0,A,0.0
2020-04-02,Alpha Air,x,AL,104,BBB,"Brill, BB",AAA,"Aston, AA",1000,1215,500.0,,,0.0
2020-04-03,Alpha Air,x,AL,105,AAA,"Aston, AA",BBB,"Brill, BB",1300,1515,500.0,,,0.0
2020-04-15,Alpha Air,x,AL,106,BBB,"Brill, BB",AAA,"Aston, AA",1600,1815,500.0,0.0,,0.0
2020-04-16,Alpha Air,x,AL,107,AAA,"Aston, AA",BBB,"Brill, BB",1900,2115,500.0,1.0,B,0.0
not-a-date,Alpha Air,x,AL,108,AAA,"Aston, AA",BBB,"Brill, BB",600,815,500.0,0.0,,0.0
,Alpha Air,x,AL,109,AAA,"Aston, AA",BBB,"Brill, BB",600,815,500.0,0.0,,0.0
"""

# Daily rollup of the rows kept by the 2020-04-01..2020-04-15 extract.
GOLDEN_DAILY = [
    ("2020-04-01", 1.0, 2, 3, 100.0 / 3),
    ("2020-04-02", 2.0, 0, 3, 100.0),
    ("2020-04-03", None, None, 1, None),
    ("2020-04-15", 0.0, 1, 1, 0.0),
]

GOLDEN_MONTHLY = [("2020-04", 3.0, 3, 8, 50.0)]


def write_golden_csv(folder: str) -> str:
    import os

    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "flights.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(GOLDEN_CSV)
    return path
