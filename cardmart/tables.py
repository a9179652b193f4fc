"""Names of the warehouse tables shared by multiple jobs."""

RAW_TRANSACTIONS = "ingestion.transactions"

TRANSACTIONS = "transformation.transactions"
USERS = "transformation.users"
CARDS = "transformation.cards"
MCC = "transformation.mcc"
PAYMENTS = "transformation.payments"
CHANGES = "transformation.changes"

DIM_DATE = "curated.dim_date"
DIM_CUSTOMER = "curated.dim_customer"
DIM_CARD = "curated.dim_card"
DIM_MERCHANT = "curated.dim_merchant"
DIM_MCC = "curated.dim_mcc"
DIMENSIONS = (DIM_DATE, DIM_CUSTOMER, DIM_CARD, DIM_MERCHANT, DIM_MCC)

FACT = "curated.fact_transactions"
