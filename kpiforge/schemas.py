"""Declared schemas of the three raw inputs and of the KPI outputs."""

from pyspark.sql import types as T

GAME_CATALOG = T.StructType(
    [
        T.StructField("GameID", T.StringType()),
        T.StructField("Publisher", T.StringType()),
        T.StructField("Rating", T.StringType()),
        T.StructField("Genre", T.StringType()),
        T.StructField("Game_Length", T.IntegerType()),
        T.StructField("ReleaseDate", T.DateType()),
    ]
)

# The 20 columns of a session record as produced by the game client.
SESSION_RECORD = T.StructType(
    [
        T.StructField("PlayerID", T.StringType()),
        T.StructField("GameID", T.StringType()),
        T.StructField("SessionID", T.StringType()),
        T.StructField("StartTime", T.StringType()),
        T.StructField("EndTime", T.StringType()),
        T.StructField("ActivityType", T.StringType()),
        T.StructField("Level", T.IntegerType()),
        T.StructField("ExperiencePoints", T.DoubleType()),
        T.StructField("AchievementsUnlocked", T.IntegerType()),
        T.StructField("CurrencyEarned", T.DoubleType()),
        T.StructField("CurrencySpent", T.DoubleType()),
        T.StructField("QuestsCompleted", T.IntegerType()),
        T.StructField("EnemiesDefeated", T.IntegerType()),
        T.StructField("ItemsCollected", T.IntegerType()),
        T.StructField("Deaths", T.IntegerType()),
        T.StructField("DistanceTraveled", T.DoubleType()),
        T.StructField("ChatMessagesSent", T.IntegerType()),
        T.StructField("TeamEventsParticipated", T.IntegerType()),
        T.StructField("SkillLevelUp", T.IntegerType()),
        T.StructField("PlayMode", T.StringType()),
    ]
)

# An exported session record: the 20 columns plus the export time.
PLAYER_SESSIONS = T.StructType(
    list(SESSION_RECORD.fields) + [T.StructField("ExportedAt", T.TimestampType())]
)

# One row per line of a purchase-log file.
PURCHASE_LOG = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

# The six tab-separated fields of a purchase line, in order.
PURCHASE_FIELDS = ["date", "time", "store", "item", "cost", "payment"]

SESSION_METRICS_COLUMNS = [
    "Avg_SessionDuration_minutes",
    "Avg_ExperiencePoints",
    "Avg_AchievementsUnlocked",
    "Avg_CurrencyEarned",
    "Avg_CurrencySpent",
    "Avg_QuestsCompleted",
]
