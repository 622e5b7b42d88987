"""In-depth analyses of customers, sellers, products, payments and deliveries."""
