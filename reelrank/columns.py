"""Column names and sentinel values shared by the source tables and all jobs."""

LOG_COLUMNS = (
    "row_id",
    "user_id",
    "video_id",
    "watch_ratio",
    "view_time",
    "video_duration",
)

# User profile columns that are label-encoded as integers.
USER_CATEGORICAL_COLUMNS = (
    "user_active_degree",
    "follow_user_num_range",
    "fans_user_num_range",
    "friend_user_num_range",
    "register_days_range",
)

# Despite their names, these profile columns hold unordered category codes.
DEMOGRAPHIC_COLUMNS = tuple(f"onehot_feat{i}" for i in range(18))

TEXT_COLUMNS = ("manual_cover_text", "caption", "topic_tag")

CATEGORY_NAME_COLUMNS = (
    "first_level_category_name",
    "second_level_category_name",
    "third_level_category_name",
)

DAILY_COUNT_COLUMNS = (
    "show_cnt",
    "play_cnt",
    "like_cnt",
    "comment_cnt",
    "share_cnt",
    "collect_cnt",
)

# Composite key of a view event joined to one of its user's profile rows.
CANDIDATE_KEY = ("row_id", "profile_row")

# Target columns for the classifier and the regressor, respectively.
TARGET_COLUMNS = ("liked", "watch_ratio_clipped")

# Sentinels for an unparseable id, a null label before encoding, and a null text after a join.
MISSING_ID = -1
MISSING_LABEL = "nan"
MISSING_TEXT = "-1_missing"
