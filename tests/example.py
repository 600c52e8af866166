"""Synthetic test data for three customers, small enough to verify by hand."""

EXAMPLE_TABLES = {
    "plans": [
        ("2", "Small", "1", "15", "monthly"),
        ("3", "Small Yearly", "1", "12", "annual"),
        ("4", "Medium", "2", "49", "monthly"),
        ("6", "Large", "3", "149", "monthly"),
    ],
    "customers": [
        ("1", "2023-01-10", "organic", " US ", "1-10", "a@example.com"),
        ("2", "2023-01-31", None, "DE", "11-50", "b@example.com"),
        ("3", "2023-02-05", " social ", "GB", "1-10", "c@example.com"),
    ],
    "subscriptions": [
        ("11", "1", "2", "2023-01-10", "2023-02-10", "superseded"),
        ("12", "1", "4", "2023-02-10", "2023-05-10", "superseded"),
        ("13", "1", "3", "2023-05-10", None, " Active "),
        ("21", "2", "6", "2023-01-31", "2023-03-28", "canceled"),
        ("22", "2", "2", "2023-05-28", "2023-06-28", "canceled"),
    ],
    "subscription_events": [
        ("1", "11", "created", "2023-01-10", None, "2", "2023-01-10"),
        ("2", "12", " Upgraded ", "2023-02-10", "2", "4", "2023-02-10"),
        ("3", "13", "downgraded", "2023-05-10", "4", "3", "2023-05-10"),
        ("4", "21", "created", "2023-01-31", " ", "6", "2023-02-04"),
        ("5", "21", "canceled", "2023-03-28", "6", None, "2023-03-28"),
        ("6", "22", "reactivated", "2023-05-28", None, "2", "2023-05-28"),
        ("7", "9999", "canceled", "2023-06-28", "2", None, "2023-06-28"),
    ],
    "payments": [
        ("1", "11", "15", "usd", "succeeded", "2023-01-10"),
        ("1", "11", "15", "usd", "succeeded", "2023-01-10"),
        ("2", "12", "49", "USD", "failed", "2023-02-10"),
        ("2", "12", "49", "USD", " Succeeded ", "2023-02-12"),
        ("3", "21", "149", "USD", "succeeded", "2023-01-31"),
        ("4", "21", "149", "USD", "refunded", "2023-02-28"),
        ("5", "9999", "10", "USD", "succeeded", "2023-03-01"),
    ],
}
