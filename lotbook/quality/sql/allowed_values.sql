-- The values allowed in each enumerated field, for one family or (null) for all that have it.
SELECT field, only_family, string_split(listed, ' ') AS allowed
FROM (VALUES
    ('product_type', 'bank_fixed_incomes', 'CDB RDB LCI LCA'),
    ('product_type', 'credit_fixed_incomes', 'CRA CRI DEBENTURES'),
    ('rate_type', NULL, 'EXPONENCIAL LINEAR'),
    ('indexer', NULL, 'CDI DI TR IPCA IGP_M IGP_DI INPC BCP TLC SELIC PRE_FIXADO OUTROS'),
    ('rate_periodicity', NULL, 'DIARIO MENSAL SEMESTRAL ANUAL'),
    ('calculation', NULL, 'DIAS_UTEIS DIAS_CORRIDOS'),
    ('tax_exempt', NULL, 'SIM NAO'),
    ('voucher_payment_indicator', NULL, 'SIM NAO'),
    ('voucher_payment_periodicity', NULL, 'MENSAL TRIMESTRAL SEMESTRAL ANUAL IRREGULAR OUTROS'),
    ('anbima_category', NULL, 'ACOES RENDA_FIXA MULTIMERCADO CAMBIAL'),
    ('movement_type', NULL, 'ENTRADA SAIDA'),
    ('transaction_type', 'bank_fixed_incomes',
        'APLICACAO RESGATE CANCELAMENTO PAGAMENTO_JUROS AMORTIZACAO VENCIMENTO '
        || 'TRANSFERENCIA_TITULARIDADE TRANSFERENCIA_CUSTODIA OUTROS'),
    ('transaction_type', 'credit_fixed_incomes',
        'COMPRA VENDA CANCELAMENTO PAGAMENTO_JUROS AMORTIZACAO VENCIMENTO '
        || 'TRANSFERENCIA_TITULARIDADE TRANSFERENCIA_CUSTODIA OUTROS MORA MULTA PREMIO'),
    ('transaction_type', 'funds',
        'APLICACAO RESGATE AMORTIZACAO COME_COTAS TRANSFERENCIA_COTAS OUTROS'),
    ('transaction_type', 'treasure_titles',
        'COMPRA VENDA CANCELAMENTO PAGAMENTO_JUROS AMORTIZACAO VENCIMENTO '
        || 'TRANSFERENCIA_TITULARIDADE TRANSFERENCIA_CUSTODIA OUTROS'),
    ('transaction_type', 'variable_incomes',
        'COMPRA VENDA TRANSFERENCIA_CUSTODIA TRANSFERENCIA_TITULARIDADE '
        || 'DIVIDENDOS JCP ALUGUEIS OUTROS')
) AS lists (field, only_family, listed)
