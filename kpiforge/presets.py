"""Domain constants of the game: selectors, item and rank labels, bands, feed keys.

Operators take these as parameters; nothing below is hard-coded inside an operator.
"""

from __future__ import annotations

import datetime as dt

# Event-log selectors: (reason, collectionName) of each event kind.
NEW_USER = ("/user/create", ("create_user_detail",))
LOGIN = ("/login", ("login",))
ARENA_FINISH = ("/arena/finish", ("finish_arena",))
ARENA_REWARD = ("/arena/finish", ("payment_material",))
TICKET_CHARGE = ("/user/arenaTicket/charge", ("consume_material",))
GRADE_UP = ("/character/gradeup", ("grade_up_character",))
SHOP_BUY = ("/arena/season-shop/buy", ("payment_material", "payment_hero_gacha"))
PACK_REVEAL = ("/inventory/pack/reveal", ("reveal_hero_gacha_pack",))
BREEDING = ("/character/breeding", ("payment_character",))
GRADE_UP_MATERIAL = ("/character/gradeup", ("consume_character",))
LEVEL_UP_MATERIAL = ("/character/level/up", ("consume_character",))

# The arena ticket item whose balance changes are tracked.
TICKET_ITEM = 403000

# Hero packs whose reveals are counted: first used good in this inclusive id range.
REVEAL_PACKS = (3400004, 3400008)

# Character rarity bands by actor or data id, inclusive, in report order.
RARITY_BANDS = (
    ("legend", 101001, 102000),
    ("epic", 102001, 103000),
    ("rare", 103001, 104000),
    ("uncommon", 104001, 105000),
    ("common", 105001, 106000),
)

# Season-shop items by reward data id, in report column order.
SHOP_ITEMS = (
    (400000, "spirit_link"),
    (400001, "ale"),
    (451000, "scroll_low_fire"),
    (451010, "scroll_low_frost"),
    (451020, "scroll_low_nature"),
    (451030, "scroll_low_machine"),
    (451040, "scroll_low_light"),
    (451050, "scroll_low_dark"),
    (451001, "scroll_mid_fire"),
    (451011, "scroll_mid_frost"),
    (451021, "scroll_mid_nature"),
    (451031, "scroll_mid_machine"),
    (451041, "scroll_mid_light"),
    (451051, "scroll_mid_dark"),
    (451100, "clock"),
    (454001, "dye"),
)
OTHER_ITEM = "other"

# Account tiers and badges of the rank snapshot.
TIERS = ((1, "iron"), (2, "bronze"), (3, "silver"), (4, "gold"), (5, "platinum"))
BADGES = ((1, "red"), (2, "titanium"))

# Wallet types counted at sign-up.
WALLETS = ("meta", "face")

# Login log: row type of a login and the cutoff after which logins count for retention.
LOGIN_TYPE = "login_user"
RETENTION_CUTOFF = dt.datetime(2023, 5, 25, 12, 46, 0, tzinfo=dt.timezone.utc)
RETENTION_HORIZON = 180

# Reporting year of the tables.
YEAR_START = dt.date(2023, 4, 1)
YEAR_END = dt.date(2024, 3, 31)

# Time zones: event days are UTC; quests and web visits use Korean time.
KOREA_TZ = "Asia/Seoul"

# Landed on-chain feed keys: date keys in order of preference, then measures.
FEED_DATE_KEYS = ("일자(KST)", "일자")
MINTED_KEY = "민팅 수량"
QUEST_BURNED_KEY = "퀘스트 소각 수량"
DAO_BURNED_KEY = "다오 소각 수량"
HIGH_PRICE_KEY = "최고 가격(/NFT)"
QUEST_COMPLETIONS_KEY = "퀘스트 완료 수"

# On-chain assets.
AGENT_ASSETS = ("agent_common", "agent_uncommon", "agent_rare", "agent_epic", "agent_legend")
TRADED_ASSETS = AGENT_ASSETS + ("pack_basic_epic", "material_chip", "material_ticket")
CONTRIBUTION_PACKS = (
    "supply_pack_alpha",
    "supply_pack_beta",
    "supply_pack_gamma",
    "starter_rare_pack_1",
    "starter_rare_pack_2",
    "starter_legend_pack_1",
    "starter_legend_pack_2",
    "elite_epic_pack_1",
    "elite_epic_pack_2",
)
AIRDROP_PACKS = (
    "section_pack_a",
    "section_pack_b",
    "mentor_rare_pack",
    "envoy_rare_pack",
    "greeting_rare_pack",
    "wallet_rare_pack",
    "guild_a_rare_pack",
    "guild_b_rare_pack",
    "guild_c_rare_pack",
    "guild_d_rare_pack",
    "guild_e_rare_pack",
    "guild_f_rare_pack",
)

# Feed query names.
QUEST_DAILY = "quest_daily"
QUEST_GLOBAL = "quest_global"
QUEST_WEEKLY = "quest_weekly"
QUEST_PREMIUM = "quest_premium"
PACK_CONTRIBUTION_FEED = "pack_contribution"
PACK_AIRDROP_FEED = "pack_airdrop"

# Tracked CDN downloads and the throttle between counted requests.
TRACKED_URLS = (
    "https://cdn.playfield.test/Launcher.exe",
    "https://cdn.playfield.test/Patch.zip",
)
LOAD_BALANCER = "http_load_balancer"
THROTTLE_SECONDS = 60
