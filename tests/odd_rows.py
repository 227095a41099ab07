"""Edge-case test data. All rows are synthetic, and many are deliberately malformed."""

import math

MAX_ID = 2**63 - 1
MAX_TIMESTAMP = 4_102_444_799

RATING_LINES = [
    "",
    " \t ",
    ",,,,",
    "user, movie, rating, time",
    "9001,9101,3.0,",
    "9001,9101,3.0, ,",
    "x, +09101, .5, y",
    "\t9002\t,\x01 9101 ,4.,-7,extra,fields",
    "9003, 9102, 35e-1, 1.5",
    "9003, -9102, -0.0, 0",
    "9003, 9102.0, 4, 0",
    "9003, 9102\x7f, 4, 0",
    "9003, 9102\u2028, 4, 0",
    "9003, \u0669, 4, 0",
    f"9004, {MAX_ID}, 4, {MAX_ID + 1}",
    f"9004, {MAX_ID + 1}, 4, 0",
    *[
        f"9004, 9103, {bad_rating}, 0"
        for bad_rating in ("NaN", "inf", "1e999", "4f", "0x1p2")
    ],
    *[f"9004, 9103, {bad_rating}, 0" for bad_rating in ('"4"', ".", "4 .5")],
    *[f"{user}, 9104, 5, 1" for user in range(9001, 9008)],
    *[f"9005, {movie}, 2.5, 1" for movie in range(9103, 9109)],
    "9001, 9101, 4.0, 100",
]

MOVIE_LINES = [
    "\ufeff9108, After A Byte Order Mark, Drama",
    "9101, Old Cut (1990), Drama",
    "009101 , New Cut (1991) , Comedy|Drama|",
    "9101, Only One Comma",
    '9102, "Salt, Sand and Sky" (2001), Drama| War |Drama',
    "9103,,",
    "9104, Line\u2028Separator, ||",
    "9105, Gaps, |A||B| |",
    "9106, Trailing Comma, Drama,",
    "x, Bad Id, Drama",
    "\t",
]

USER_LINES = [
    "9001, M, 18, 1, 00501",
    "9002, f, 19, x,",
    "9003, , 35",
    "9004, M, 51, 1, 00504",
    "9004, F, old",
    "9005, M",
    "9006,,,",
    "9007, X, 2147483648, 2147483647, ,",
    "nobody, M, 30",
    "",
]

REVIEW_LINES = [
    "",
    " ",
    ";;;;",
    "9201",
    '9202;"quoted; still split";COST;STAFF;negative',
    "9203;back\\slash\\;COST;STAFF;positive;extra",
    ";onlywithoutid;LONELY;LONELY;positive",
    "9204;ΟΔΟΣ İstanbul ĐẸP;;;negative",
    "\ufeff9205;#not a comment;COST;STAFF;Negative",
]

RATINGS = [
    (None, None, None, None, 1),
    (None, None, None, None, 9),
    (9001, 9101, math.nan, 5, 1),
    (9001, 9101, math.nan, 5, 2),
    (9001, 9101, math.inf, 5, 2),
    (9001, 9101, -math.inf, 5, 2),
    (9001, 9101, 4.0, 100, 2),
    (9001, 9101, 2.0, 100, 1),
    (9001, 9101, 5.0, None, 1),
    (9001, 9102, 3.25, 1900, 3),
    (9001, 9103, -1.0, 3701, 3),
    (9002, 9101, 10.0, 0, 3),
    (9002, 9102, 1.0, MAX_TIMESTAMP, 3),
    (9002, 9103, 1.0, MAX_TIMESTAMP + 1, 3),
    (9002, 9104, 1.0, MAX_ID, 3),
    (-9003, -9103, 1.5, -1, 3),
    (MAX_ID, MAX_ID, 1.5, 86_399, 3),
    (0, 0, 1.5, 86_400, 3),
    *[(user, 9105, 0.0, 7, 4) for user in range(9010, 9022)],
    *[(user, 9106, 3.0 + user % 2, 8, 4) for user in range(9010, 9022)],
    *[(user, 9107, 4.5, 9, 4) for user in range(9010, 9022)],
]

MOVIES = [
    (None, "No Id (1999)", "Drama"),
    (9101, "Replaced (1980)", "Drama"),
    (9101, None, None),
    (9102, "Padded (2004)\t ", " A |A||b| "),
    (9103, "", ""),
    (9104, "Not Last (1999) cut", "||"),
    (9105, "Gaps", "|A||B| |"),
    (9106, "Other Digits (\u0661\u0669\u0669\u0669)", "\U0001f3ac|\uffee|A"),
    (0, "Ancient (0042)", "A"),
]

USERS = [
    (None, "M", 30, 1, "0"),
    (9001, "M", 18, 1, "0"),
    (9001, None, None, None, None),
    (9002, " F", -1, 99, "0"),
    (-9003, "f", 999, 99, "0"),
    (0, "Female", None, 99, "0"),
    *[(user, "mF"[user % 2], 50 + user % 2, 99, "0") for user in range(9010, 9022)],
]

REVIEWS = [
    (None, None, None, None, None),
    (None, "onlywithoutid", "LONELY", "LONELY", "positive"),
    ("", "empty id", "", "", ""),
    ("9301", "", "COST", "STAFF", "positive"),
    ("9301", ' ,"(*)" ', "COST", "STAFF", "negative"),
    ("9301", "the the", "COST", "STAFF", "Negative"),
    ("9302", "so so so bad so so", None, None, "negative"),
    ("9302", "so so so bad so so", None, None, "positive"),
    ("9303", "Café cafe\u0301 «café». !!! =\u0338x x", "COST", "RARE", "negative"),
    ("9303", "same length, other text, yes", "COST", "RARE", "negative"),
    ("9304", "not the best\tstay\u00a0ever \U0001f600 not", "RARE", "RARE", "negative"),
    ("9305", "one", "RARE", "STAFF", None),
    ("9306", "long " * 5000 + "last", "RARE", "STAFF", "positive"),
]

STOPWORDS = ["the", "the", None, "", "Bad", "so so", "NOT, the (best)", "(one)"]
