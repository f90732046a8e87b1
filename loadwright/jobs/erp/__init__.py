"""ERP jobs for sales orders, order items and business partners."""
