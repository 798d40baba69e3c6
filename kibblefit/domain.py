"""Constants for the two analyses: model features, reported breeds and the hyperparameter grid."""

# Nutrition columns in model input order. The baseline rating model excludes the display shelf.
ALL_FEATURES = (
    "calories",
    "protein",
    "fat",
    "sodium",
    "fiber",
    "carbo",
    "sugars",
    "potass",
    "vitamins",
    "shelf",
    "weight",
    "cups",
)
NUTRITION_FEATURES = tuple(name for name in ALL_FEATURES if name != "shelf")
RATING = "rating"
NUMERIC_COLUMNS = (*ALL_FEATURES, RATING)

# Sentinel value for "unknown" in the cereal data.
UNKNOWN_MARKER = -1

# An eight-ounce steak, in NUTRITION_FEATURES order: an example far outside the training distribution.
WHAT_IF_FOOD = (568, 62.16, 33.68, 840, 0, 0, 0, 688, 0, 1, 1)

# Hyperparameter values for the linear regression grid search.
MAX_ITERS = (1, 10, 100, 1000, 10000)
LOSSES = ("squaredError", "huber")
REG_PARAMS = (0.0, 0.5, 1.0)
ELASTIC_NETS = (0.0, 0.5, 1.0)

# Fractions of rows held out for testing.
RATING_TEST_FRACTION = 0.2
AGE_TEST_FRACTION = 0.25

# Minimum number of complete rows required to fit a per-manufacturer model.
MIN_MANUFACTURER_ROWS = 30

# Breeds whose purebred percentage is reported, keyed by the short name used in result columns.
REPORTED_BREEDS = {"labrador": "Labrador Retriever", "chihuahua": "Chihuahua"}

# Register columns: owner id, dogs per owner, owner age class and the features used to predict it.
OWNER = "halter_id"
DOG_COUNT = "anzahl"
AGE_CLASS = "alter_halter"
AGE_INPUTS = ("rasse1", "geschlecht_hund", "rasse2")

DEFAULT_SEED = 17
