-- receipts joined with themselves on different items
with h as (
    select distinct receipt_id, upper(trim(item_code, E' \t\n\r')) item
    from (select distinct on (receipt_id, line_no) * from basket_lines) where quantity > 0
), i as (
    select item, count(*) n from h group by item
), p as (
    select a.item item_a, b.item item_b, count(*) receipts from h a join h b on a.receipt_id = b.receipt_id and a.item < b.item group by all
)
select item_a, item_b, receipts, a.n receipts_a, b.n receipts_b, receipts / t.n::double support, receipts / a.n::double confidence_ab,
       receipts / b.n::double confidence_ba, receipts::double * t.n / (a.n::double * b.n) lift
from p join i a on a.item = item_a join i b on b.item = item_b, (select count(distinct receipt_id) n from h) t
