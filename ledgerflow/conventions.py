"""Constants and default values that have a fixed meaning in the stored data."""

# Placeholder for a name, ticker or type that is not known yet.
UNDEFINED = "Undefined"

# Defaults for banks and currencies first seen in a statement.
DEFAULT_COUNTRY = "FR"
DEFAULT_SYMBOL = "-"

# Defaults for broker accounts, since exports have no bank, account type or currency.
BROKER_BANK_ID = 0
BROKER_ACCOUNT_TYPE = "INVESTMENT"
BROKER_CURRENCY = "EUR"

# The payment method and categories that the reports look up by name.
WITHDRAWAL_METHOD = "RETRAIT"
WITHDRAWAL_CATEGORY = "Retrait"
DEFAULT_CATEGORY = "Non catégorisé"
TRANSFER_CATEGORIES = ("Virements internes", "Epargne")

# Payment statuses for an occurrence of a recurring plan.
STATUS_PAID = "Payé"
STATUS_PAID_IN = "Payé en "
STATUS_PENDING = "En attente"

# Inbox folders. An ingestion run reads new files and retries previously failed ones.
NEW_FOLDER = "to_process"
RETRY_FOLDER = "error"
ARCHIVE_FOLDER = "archives"
