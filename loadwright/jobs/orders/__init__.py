"""Jobs for customer orders, order items and payments."""
