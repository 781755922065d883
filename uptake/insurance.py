"""Columns, category encodings and feature spec for the vehicle insurance dataset."""

from datetime import timedelta

from uptake.operators.encoding import Encoding
from uptake.operators.preparation import FeatureSpec
from uptake.sources.csv_lines import CsvLayout

# CSV headers of the unlabelled and labelled exports.
SCORING_HEADER = "id,Gender,Age,Driving_License,Region_Code,Previously_Insured,Vehicle_Age,Vehicle_Damage,Annual_Premium,Policy_Sales_Channel,Vintage"
TRAINING_HEADER = f"{SCORING_HEADER},Response"

# Known values of each categorical column. Each value is encoded as its index.
CATEGORY_VALUES = {
    "gender": ("Female", "Male"),
    "vehicle_age": ("< 1 Year", "1-2 Year", "> 2 Years"),
    "vehicle_damage": ("No", "Yes"),
}

FEATURES = tuple(SCORING_HEADER.lower().split(",")[1:])
LABEL = "response"
# Continuous features. The rest are categorical, so their ranges are not meaningful.
MEASURES = ("age", "annual_premium", "vintage")
SEGMENTS = ("region_code", "policy_sales_channel")

LABELLED = Encoding(FEATURES, CATEGORY_VALUES, LABEL)
UNLABELLED = Encoding(FEATURES, CATEGORY_VALUES)
TRAINING_CSV = CsvLayout(TRAINING_HEADER, LABELLED)
SCORING_CSV = CsvLayout(SCORING_HEADER, UNLABELLED)

# Premiums have a much larger scale than other features, and age matters by decade. The insured and
# damage flags have a strong negative correlation, so one four-level feature captures both.
RECIPE = FeatureSpec(
    inputs=FEATURES,
    scaled={"annual_premium": 200},
    bucketed={"age": 10},
    combined={"previously_insured": {"vehicle_damage": 4, "previously_insured": -2}},
)

# Feature vector size of the wider customer extract.
VECTOR_WIDTH = 40
# Attribution window: how long after a prediction a response still counts as its outcome.
REPLY_WINDOW = timedelta(days=30)
