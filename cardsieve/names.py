"""Column names, feature lists and labels shared across the library."""

TIME = "trans_date_trans_time"
CARD = "cc_num"
LABEL = "is_fraud"
ROW_KEY = ("source", "row_id")

TRAIN_FILE = "txn_train"
TEST_FILE = "txn_test"
BOTH_FILES = (TRAIN_FILE, TEST_FILE)

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
SPLITS = (TRAIN, VALIDATION, TEST)

DEFAULT_SEED = 42

# Model inputs. Each list follows the feature matrix column order, which saved models depend on.
ROW_FEATURES = (
    "amt",
    "amt_log",
    "amt_is_round",
    "age",
    "distance_km",
    "city_pop_log",
    "hour",
    "day",
    "month",
    "dayofweek",
    "is_weekend",
    "is_night",
)
HISTORY_FEATURES = (
    "card_txn_1h",
    "card_txn_24h",
    "card_amt_ratio",
    "card_amt_dev",
    "card_hours_since_last",
    "card_dist_from_home_km",
    "card_category_seen",
    "card_is_new",
)
CATEGORICAL = ("category", "gender", "state", "merchant")
TARGET_ENCODED = ("merchant", "state", "category")
