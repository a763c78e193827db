"""Reports and audits on restaurants, couriers, orders, customers and the loyalty programme."""
