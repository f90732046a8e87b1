"""Customer attribute columns and value constraints for the customer tables."""

ATTRIBUTES = (
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "join_date",
    "customer_status",
    "loyalty_points",
)

# Allowed values for categorical columns.
CUSTOMER_STATUSES = ("Active", "Inactive", "Pending")
ORDER_STATUSES = ("Placed", "Shipped", "Delivered", "Cancelled")
PAYMENT_METHODS = ("Credit Card", "Online Wallet", "Bank Transfer")
ISSUE_TYPES = ("Technical", "Billing", "Other")
RESOLUTION_STATUSES = ("Open", "Closed", "Pending")
UNRESOLVED_STATUSES = ("Open", "Pending")

# Allowed ranges for numeric columns (inclusive).
LOYALTY_POINTS_RANGE = (0, 5000)
ORDER_AMOUNT_RANGE = (10, 1000)
PAYMENT_AMOUNT_RANGE = (10, 1000)
ITEM_QUANTITY_RANGE = (1, 10)
ITEM_PRICE_RANGE = (10, 200)
PHONE_EXTENSION_RANGE = (100, 999)
