-- The five product families.
SELECT unnest([
    'bank_fixed_incomes', 'credit_fixed_incomes', 'funds', 'treasure_titles', 'variable_incomes'
]) AS product_family
